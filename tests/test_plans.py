"""Physical plan checks: native expressions only, no cartesian products, filters reach the scans."""

import pytest

from cellscope.plans import cells, experience, network, roaming, usage


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    usage.iot_circle_report, usage.usage_floor_buckets, usage.iot_device_activity,
    roaming.roaming_slot_kpis, roaming.roaming_alerts, roaming.roaming_alerts_gap_filled,
    roaming.partner_daily_summary, cells.cell_dimension, cells.band_throughput_summary,
    cells.counter_inventory_match, cells.inventory_change_log, cells.cell_dimension_history,
    cells.cell_throughput_history,
    experience.experience_summary, experience.most_used_cells, experience.network_most_used_cells,
    network.session_cell_distance, network.merge_active_hours, network.hour_signatures,
    network.travelling_subscribers, network.cell_session_load,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_product(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in text, node


def test_alert_filters_reach_the_scan_and_lags_share_one_window(spark, sf0001):
    df = roaming.roaming_alerts(spark, sf0001)
    text = plan_text(df)
    assert "PushedFilters: [In(partition_date" in text or "PushedFilters: [IsNotNull(partition_date)" in text
    assert text.count("Window [") == 1


def test_scans_read_only_needed_columns(spark, sf0001):
    text = plan_text(network.circle_daily_kpis(spark, sf0001))
    schema_line = [ln for ln in text.splitlines() if "ReadSchema" in ln][0]
    assert "end_cell_id" not in schema_line and "confidence" not in schema_line


def test_day_filter_is_pushed_down(spark, sf0001):
    text = plan_text(usage.iot_circle_report(spark, sf0001))
    assert "PushedFilters: [IsNotNull(partition_date), EqualTo(partition_date" in text


def test_top_k_keeps_a_partial_limit_before_the_shuffle(spark, sf0001):
    for df in (network.top_data_subscribers(spark, sf0001), experience.most_used_cells(spark, sf0001)):
        assert plan_text(df).count("WindowGroupLimit") == 2
