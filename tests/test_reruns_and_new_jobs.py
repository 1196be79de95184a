"""Re-runs, folder feeds, repeatable clustering, strict numbers and the movement and incident jobs, on made-up rows."""

from pyspark.sql import functions as F

from cellscope.functions.text import decimal_number
from cellscope.operators import clustering, mobility, roaming, usage
from cellscope.plans import roaming as roaming_jobs
from cellscope.plans import streams
from cellscope.plans.feeds import busiest_subscriber
from cellscope.sources import sinks
from helpers import sessions, utc


def test_circle_report_has_every_circle(spark):
    rows = spark.range(1500).select(F.col("id").alias("imsi"), F.lit(5).alias("total_usage_bytes"), F.col("id").cast("string").alias("circle_lsr"))
    assert usage.circle_report(rows).count() == 1500


def test_numbers_are_plain_decimals(spark):
    texts = ["1", "-2.5", "+.5", "3.", "NaN", "Infinity", "5d", "1e3", "", " 1", "n/a", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(decimal_number("t")).collect()] == [1, -2.5, 0.5, 3, *[None] * 8]


def test_rerun_replaces_days_that_are_empty_now(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "day string, n int")
    table = f"{scratch}/table"
    first = sinks.with_known_scope(rows.select("day"), table)
    sinks.publish(rows, table, ["day"], scope=first)
    rerun = rows.where("day = 'b'")
    sinks.publish(rerun, table, ["day"], scope=sinks.with_known_scope(rerun.select("day"), table))
    assert [tuple(r) for r in sinks.read_current(spark, table, rows.schema, ["day"]).collect()] == [("b", 2)]


def test_one_day_of_alert_history_scans_two_partitions(spark, sf0001):
    feed = spark.read.parquet(f"{sf0001}/roaming_lu_events.parquet")
    day = "2026-05-12"
    plan = roaming.alerts_history(feed, days=[day])._jdf.queryExecution().executedPlan().toString()
    assert "In(partition_date, [2026-05-11,2026-05-12])" in plan
    whole = roaming.alerts_history(feed).where(F.col("slot15") >= F.lit(day).cast("timestamp"))
    assert roaming.alerts_history(feed, days=[day]).exceptAll(whole).count() == 0 == whole.exceptAll(roaming.alerts_history(feed, days=[day])).count()


def test_stream_reads_a_feed_stored_as_a_folder(spark, sf0001, scratch):
    feed = spark.read.parquet(f"{sf0001}/roaming_lu_events.parquet").orderBy("received_at")
    half = feed.where("imsi % 2 = 0")
    half.repartition(3).write.parquet(f"{scratch}/roaming_lu_events.parquet")
    streams.roaming_slot_stream(spark, scratch)
    feed.where("imsi % 2 <> 0 or imsi is null").write.mode("append").parquet(f"{scratch}/roaming_lu_events.parquet")
    live = streams.roaming_slot_stream(spark, scratch)
    batch = roaming_jobs.roaming_slot_kpis(spark, sf0001)
    assert live.select("plmn_operator", "slot15", "attempt_current_lucs").exceptAll(batch.select("plmn_operator", "slot15", "attempt_current_lucs")).count() == 0
    assert live.count() == batch.count() > 0


def test_clusters_do_not_depend_on_partitioning(spark):
    rows = [dict(session_id=i, imsi=None if i % 3 else 7, partition_date="2026-05-11", end_latitude=float(i % 17), end_longitude=float(i * i % 23),
                 s1_u_upload_data_volume=i * 1000, s1_u_download_data_volume=i * i * 999, last_cqi=i % 15, rsrp=-60 - i % 50) for i in range(600)]
    features = clustering.session_features(sessions(spark, rows), None, None)
    assert busiest_subscriber(features) == 7
    centres = [[c.tolist() for c in clustering.cluster_sessions(features.repartition(n), k=4)[0].clusterCenters()] for n in (1, 4, 8)]
    assert [[[round(x, 6) for x in c] for c in cs] for cs in centres[1:]] == [[[round(x, 6) for x in c] for c in centres[0]]] * 2


def test_flagged_slots_join_into_incidents(spark):
    def row(partner, time, flag, **more):
        counts = dict.fromkeys(roaming.COUNT_COLUMNS, 0) | more
        flags = dict.fromkeys(roaming.FLAG_COLUMNS, "N") | ({flag: "Y"} if flag else {})
        return (partner, utc(f"2026-05-11 {time}:00"), *counts.values(), *flags.values())

    a, b = roaming.FLAG_COLUMNS[:2]
    names = ["plmn_operator string", "slot15 timestamp", *(f"`{c}` long" for c in roaming.COUNT_COLUMNS), *(f"`{c}` string" for c in roaming.FLAG_COLUMNS)]
    rows = [row("P", "10:00", a, attempt_current_lucs=5), row("P", "10:15", None, attempt_current_lucs=100), row("P", "10:45", b, attempt_current_lups=2),
            row("P", "11:45", a), row(None, "10:15", a, TIMEOUT_current_lups=3)]
    got = {(r.plmn_operator, r.flagged_slots, tuple(r.alerts), r.attempts, r.timeouts) for r in roaming.incidents(spark.createDataFrame(rows, ", ".join(names))).collect()}
    assert got == {("P", 2, tuple(sorted([a, b])), 7, 0), ("P", 1, (a,), 0, 0), (None, 1, (a,), 0, 3)}


def test_moves_between_cells(spark):
    def session(i, imsi, time, cell):
        return dict(session_id=i, imsi=imsi, start_time=utc(f"2026-05-11 {time}:00"), end_cell_id=cell, partition_date="2026-05-11", circle="AA")

    rows = [session(1, 1, "08:00", "a"), session(2, 1, "08:10", "b"), session(2, 1, "08:10", "b"), session(3, 1, "08:20", None), session(4, 1, "08:30", "b"),
            session(5, 1, "08:40", "a"), session(6, 1, "08:50", "b"), session(7, 2, "09:00", "a"), session(8, 2, "09:30", "c"), session(9, None, "09:40", "d")]
    got = {(r.from_cell, r.to_cell): (r.moves, r.subscribers, r.mean_gap_s, round(r.out_share, 3)) for r in mobility.cell_movement_flows(sessions(spark, rows)).collect()}
    assert got == {("a", "b"): (2, 1, 600.0, 0.667), ("b", "a"): (1, 1, 600.0, 1.0), ("a", "c"): (1, 1, 1800.0, 0.333)}


def test_moves_with_copies_and_missing_values_from_one_shuffle_of_sessions(spark):
    def session(i, imsi, time, cell):
        return dict(session_id=i, imsi=imsi, start_time=time and utc(f"2026-05-11 {time}:00"), end_cell_id=cell, partition_date="2026-05-11", circle="AA")

    # Made-up sessions: equal start times, no id, no start time, and hours without a session between two moves.
    rows = [session(1, 1, "08:00", "a"), session(2, 1, "08:00", "b"), session(None, 1, "08:00", "c"), session(3, 1, "11:00", "a"),
            session(4, 2, None, "a"), session(5, 2, None, "b"), session(6, 2, "08:00", "c"), session(7, None, "08:10", "a"), session(8, 2, "08:20", None)]
    day = "2026-05-11"
    wanted = {(day, "c", "a", 1, 1, 0.0, 1.0), (day, "a", "b", 1, 1, 0.0, 1.0), (day, "b", "a", 1, 1, 10800.0, 1.0), (None, "a", "b", 1, 1, None, 1.0)}
    for copies in (1, 3):
        flows = mobility.cell_movement_flows(sessions(spark, rows * copies).repartition(3))
        assert {tuple(r) for r in flows.collect()} == wanted
        plan = flows._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
        assert "ReusedExchange" in plan and "hashpartitioning(session_id" not in plan
