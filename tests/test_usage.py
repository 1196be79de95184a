from pyspark.sql import functions as F

from cellscope.operators import usage
from helpers import circles, registry, sessions

DAY = "2026-05-11"
# A made-up device id; the rows below are invented for the tests.
DEV = 999701000000001


def _usage(spark, regs, rows, dedupe=False):
    return usage.device_usage(sessions(spark, rows), registry(spark, regs), circles(spark), DAY, dedupe=dedupe)


def test_null_volume_drops_the_session(spark):
    rows = [
        {"session_id": 1, "partition_date": DAY, "circle": "AA", "imsi": DEV,
         "s1_u_upload_data_volume": 1, "s1_u_download_data_volume": 2},
        {"session_id": 2, "partition_date": DAY, "circle": "AA", "imsi": DEV,
         "s1_u_upload_data_volume": None, "s1_u_download_data_volume": 50},
    ]
    out = _usage(spark, [str(DEV)], rows).collect()
    assert [(r.imsi, r.total_usage_bytes, r.circle_lsr, r.day) for r in out] == [(DEV, 3, "AA", DAY)]


def test_registry_listing_multiplies_and_dedupe_counts_once(spark):
    rows = [{"session_id": 1, "partition_date": DAY, "circle": "AA", "imsi": DEV,
             "s1_u_upload_data_volume": 1, "s1_u_download_data_volume": 2}]
    regs = [str(DEV), f" {DEV} "]  # the same device listed twice, once with spaces
    assert _usage(spark, regs, rows).first().total_usage_bytes == 6
    assert _usage(spark, regs, rows, dedupe=True).first().total_usage_bytes == 3


def test_junk_registry_ids_match_nothing(spark):
    rows = [{"session_id": 1, "partition_date": DAY, "circle": "AA", "imsi": 999701000000000,
             "s1_u_upload_data_volume": 1, "s1_u_download_data_volume": 2}]
    regs = ["N/A", "", "IMSI", "9.99701E+14", "99970100000000x"]
    assert _usage(spark, regs, rows).count() == 0


def test_repeated_sessions_count_each_time_and_circles_stay_apart(spark):
    base = {"partition_date": DAY, "imsi": DEV, "s1_u_upload_data_volume": 5, "s1_u_download_data_volume": 5}
    rows = [dict(base, session_id=1, circle="AA"), dict(base, session_id=1, circle="AA"), dict(base, session_id=2, circle="BB"),
            dict(base, session_id=3, circle="ZZ")]
    out = {r.circle_lsr: r.total_usage_bytes for r in _usage(spark, [str(DEV)], rows).collect()}
    assert out == {"AA": 20, "BB": 10}


def test_report_buckets_are_closed_on_the_right(spark):
    mib = 1048576
    vols = [0, mib, mib + 1, 5 * mib, 5 * mib + 1]
    rows = [{"session_id": i, "partition_date": DAY, "circle": "AA", "imsi": DEV + i,
             "s1_u_upload_data_volume": 0, "s1_u_download_data_volume": v} for i, v in enumerate(vols)]
    regs = [str(DEV + i) for i in range(len(vols))]
    r = usage.circle_report(_usage(spark, regs, rows)).first()
    assert r.cnt_imsi == 5
    buckets = [r["range_0-1"], r["range_1-2"], r["range_2-3"], r["range_3-4"], r["range_4-5"], r["range_more_than_5_mb"]]
    assert buckets == [1, 1, 0, 0, 1, 1]


def test_registry_load_validates_fifteen_digits(spark):
    regs = registry(spark, [f"{DEV}", f" {DEV}", "N/A", "12345", "9.99701E+14", f"{DEV}0"])
    devices, rejected = usage.registry_load(regs)
    got = devices.collect()
    assert [(r.imsi, r.registry_rows) for r in got] == [(DEV, 2)]
    assert rejected.count() == 4


def test_floor_buckets_and_extremes(spark):
    rows = [{"session_id": i, "partition_date": DAY, "circle": "AA", "imsi": DEV + i,
             "s1_u_upload_data_volume": 0, "s1_u_download_data_volume": v} for i, v in enumerate([10, 3 * 1048576 + 7])]
    u = _usage(spark, [str(DEV), str(DEV + 1)], rows)
    flags = sorted(r.flag_mb for r in usage.floor_buckets(u).collect())
    assert flags == [0, 3]
    ext = usage.usage_extremes(u).first()
    assert (ext.total_usage_bytes_min, ext.total_usage_bytes_max, ext.devices) == (10, 3 * 1048576 + 7, 2)


def test_usage_sql_matches_at_sf001(spark, sf001):
    from sqlcheck import diff

    from cellscope.plans import usage as jobs

    assert diff(jobs.all_days_usage(spark, sf001).select("imsi", "total_usage_bytes", "circle_lsr", "day"),
                jobs.IOT_USAGE_UPSERT_SQL, sf001) is None
    assert diff(jobs.iot_circle_report(spark, sf001), jobs.IOT_CIRCLE_REPORT_SQL, sf001) is None
    assert diff(jobs.iot_usage_day_pivot(spark, sf001), jobs.IOT_USAGE_DAY_PIVOT_SQL, sf001) is None


def test_upsert_replaces_instead_of_doubling(spark, sf0001, scratch):
    from cellscope.plans import usage as jobs

    table = f"{scratch}/usage"
    first = jobs.iot_usage_upsert(spark, sf0001, usage_table=table)
    n = first.count()
    total = first.agg(F.sum("total_usage_bytes")).first()[0]
    again = jobs.iot_usage_upsert(spark, sf0001, usage_table=table)
    assert again.count() == n
    assert again.agg(F.sum("total_usage_bytes")).first()[0] == total
    # Re-running a single day leaves the other day untouched.
    day = sorted({r.day for r in first.select("day").distinct().collect()})[0]
    after = jobs.iot_usage_upsert(spark, sf0001, days=[day], usage_table=table)
    assert after.count() == n
