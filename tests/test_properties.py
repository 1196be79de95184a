"""Property checks: decoders against a direct Python reading of the rules, invariants on real feeds."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellscope.functions import cells as fc
from cellscope.operators import cells, experience, usage
from helpers import inventory


def _python_decode(ecgi, cell_id):
    if ecgi is None or cell_id is None:
        return None, None, "unmapped", "NA"
    end = ecgi[:6] + (cell_id.rjust(9, "0") if len(cell_id) <= 9 else cell_id[:9])
    digits = end[6:15]
    local = int(digits) % 256 if len(digits) == 9 and digits.isascii() and digits.isdigit() else None
    band = next((b for b, ids in fc.BAND_LOCAL_IDS.items() if local in ids), "unmapped")
    cnum = f"cNum{fc.CELL_NUMBERS[local]}" if local in fc.CELL_NUMBERS else "NA"
    return end, local, band, cnum


ids = st.one_of(st.none(), st.text(alphabet="0123456789", min_size=0, max_size=11), st.sampled_from(["#N/A", " 12", "1e5"]))
ecgis = st.one_of(st.none(), st.text(alphabet="0123456789", min_size=3, max_size=13))


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(ecgis, ids), min_size=1, max_size=30))
def test_decoders_follow_the_rules(spark, pairs):
    rows = [dict(ecgi=e, cell_id=c, snapshot_date="20260511") for e, c in pairs]
    got = [(r.end_cell_id, r.local_id, r.band, r.cnum) for r in cells.decode(inventory(spark, rows)).collect()]
    assert got == [_python_decode(e, c) for e, c in pairs]


def test_histogram_covers_every_positive_row(spark, sf001):
    from cellscope.plans import usage as jobs

    u = jobs.all_days_usage(spark, sf001)
    day = u.agg(F.max("day")).first()[0]
    report = usage.circle_report(u, day).collect()
    rows = u.where(F.col("day") == day)
    positive = {r.circle_lsr: r["count"] for r in rows.where("total_usage_bytes > 0").groupBy("circle_lsr").count().collect()}
    for r in report:
        buckets = sum(r[c] for c in ["range_0-1", "range_1-2", "range_2-3", "range_3-4", "range_4-5", "range_more_than_5_mb"])
        assert buckets == positive.get(r.circle_lsr, 0)


def test_summary_inequalities_and_partitioning(spark, sf001):
    from cellscope.plans import experience as jobs

    out = jobs.network_experience_summary(spark, sf001).cache()
    for env in experience.ENV_ORDER:
        bad = out.where(
            (F.col(f"{env}_bad_hsi_1M_sec") > F.col(f"{env}_bad_hsi_2M_sec"))
            | (F.col(f"{env}_bad_hsi_2M_sec") > F.col(f"{env}_hsi_sec"))
        )
        assert bad.count() == 0
    # The relational result does not depend on how the input is partitioned.
    from cellscope.plans.feeds import Feeds, cohort_circle

    f = Feeds(spark, sf001)
    day = f.hourly_sessions.agg(F.max("partition_date")).first()[0]
    code, slug = cohort_circle(f.hourly_sessions, f.cohort, f.circle_registry, day)
    tp = cells.cell_throughput(f.cell_counters, f.cell_inventory, f.circle_registry, code, day)
    s = experience.cohort_sessions(f.hourly_sessions, f.cohort, slug, day)
    a = experience.experience_summary(s.repartition(1), tp, slug)
    b = experience.experience_summary(s.repartition(13), tp.repartition(7), slug)
    key = ["partition_date", "imsi"]
    assert a.orderBy(*key).collect() == b.orderBy(*key).collect()


def test_results_do_not_depend_on_the_session_time_zone(spark, sf0001):
    from cellscope.plans import network, roaming

    def snapshot():
        alerts = roaming.roaming_alerts(spark, sf0001).select("plmn_operator", F.unix_seconds("slot15").alias("s"),
                                                            "attempt_current_lucs").collect()
        late = network.late_session_report(spark, sf0001).orderBy("circle", "partition_date").collect()
        spans = network.activity_hour_spans(spark, sf0001).orderBy("session_id").select("first_hour", "last_hour").collect()
        return alerts, late, spans

    base = snapshot()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_usage_quantiles_within_rank_error(spark, sf001):
    from cellscope.plans import usage as jobs

    values = {}
    for r in jobs.all_days_usage(spark, sf001).collect():
        values.setdefault((r.circle_lsr, r.day), []).append(r.total_usage_bytes)
    for r in jobs.approx_usage_quantiles(spark, sf001).collect():
        vals = sorted(values[(r.circle_lsr, r.day)])
        n = len(vals)
        assert r.devices == n
        for q, est in ((0.5, r.p50_bytes), (0.95, r.p95_bytes)):
            assert est in vals
            lo, hi = sum(v < est for v in vals), sum(v <= est for v in vals)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_distinct_subscribers_within_five_percent(spark, sf001):
    from cellscope.plans import network
    from cellscope.plans.feeds import Feeds

    exact = {
        (r.circle, r.partition_date): r.n
        for r in Feeds(spark, sf001).radio_sessions.where("imsi IS NOT NULL").groupBy("circle", "partition_date")
        .agg(F.count_distinct("imsi").alias("n")).collect()
    }
    for r in network.approx_distinct_subscribers(spark, sf001).collect():
        assert abs(r.subscribers - exact[(r.circle, r.partition_date)]) <= 0.05 * exact[(r.circle, r.partition_date)]


def test_daily_run_is_idempotent(spark, sf0001, scratch):
    from cellscope.plans.daily import daily_network_run

    first = sorted((r.step, r.rows) for r in daily_network_run(spark, sf0001, out_dir=f"{scratch}/daily").collect())
    again = sorted((r.step, r.rows) for r in daily_network_run(spark, sf0001, out_dir=f"{scratch}/daily").collect())
    assert first == again and len(first) > 4 and all(n > 0 for _, n in first)
