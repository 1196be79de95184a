"""Cell load over time, session throughput, counter names, and defaults that look at little data; hand-worked."""

import random

import pytest
from helpers import circles, cohort, counters, events, hourly, inventory, registry, sessions, utc
from pyspark.sql import functions as F

from cellscope.operators import clustering, names, usage
from cellscope.operators import sessions as ops
from cellscope.plans import cells, roaming

DAY = "2026-05-11"
CELL = "999701000256016"


def session(i, start, end, cell=CELL, **more):
    return dict(session_id=i, partition_date=DAY, circle="AA", imsi=1, end_cell_id=cell, start_time=utc(f"{DAY} {start}"), end_time=end and utc(f"{DAY} {end}"), **more)


def test_peak_load_counts_sessions_open_at_the_same_moment(spark):
    rows = [
        session(1, "09:50:00", "10:10:00"), session(1, "09:50:00", "10:10:00"), session(2, "10:05:00", "10:20:00"),
        session(3, "10:20:00", "10:30:00"), session(4, "10:25:00", "10:26:00"), session(5, "10:40:00", None),
        session(6, "10:40:00", "10:40:00"), session(7, "10:40:00", "10:41:00", cell=None),
    ]
    got = {r.hour_start.hour: (r.end_cell_id, r.peak_sessions, r.peak_at.strftime("%H:%M"), r.open_s) for r in ops.cell_peak_load(sessions(spark, rows)).collect()}
    # From 10:05 two are open; at 10:20 one ends as another starts; at 10:25 there are two again, later.
    assert got == {9: (CELL, 1, "09:50", 600.0), 10: (CELL, 2, "10:05", 600.0 + 900 + 600 + 60)}


def test_session_throughput_weighs_periods_by_shared_seconds(spark):
    dims = spark.createDataFrame([(DAY, "NE", "cNum0", CELL)] * 2, "partition_date string, ne_name string, cnum string, end_cell_id string")
    base = dict(partition_date=DAY, qci="QCI9", ne_id="1", ne_name="NE", cnum="cNum0", ipthruthpdltime_ms=8000)
    rows = [
        dict(base, event_time=f"{DAY} 10:00:00", ipthruthpvodlbyte_kbytes=1000),
        dict(base, event_time=f"{DAY} 10:00:00", ipthruthpvodlbyte_kbytes=3000),  # 4000 kB in 16 s: 2000 kbit/s
        dict(base, event_time=f"{DAY} 10:15:00", ipthruthpvodlbyte_kbytes=500),  # 500 kbit/s
        dict(base, event_time=f"{DAY} 10:30:00", ipthruthpvodlbyte_kbytes=0),
        dict(base, event_time=f"{DAY}T10:30:00", ipthruthpvodlbyte_kbytes=9000),
        dict(base, event_time=f"{DAY} 10:30:00", ipthruthpvodlbyte_kbytes=9000, qci="QCI1"),
    ]
    rates = ops.period_rates(counters(spark, rows), dims)
    s = [session(1, "10:05:00", "10:35:00"), session(1, "10:05:00", "10:35:00"), session(2, "10:31:00", "10:40:00"), session(3, "10:01:00", None)]
    got = {r.session_id: (r.covered_s, r.throughput_kbps, r.slow_s) for r in ops.session_throughput(sessions(spark, s), rates).collect()}
    assert got == {1: (1500.0, (600 * 2000 + 900 * 500) / 1500, 900.0), 2: (0.0, None, 0.0), 3: (0.0, None, 0.0)}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_similar_names_match_comparing_all_pairs(spark, edits):
    rng = random.Random(edits)
    words = ["".join(rng.choices("abC", k=rng.randint(0, 9))) for _ in range(70)]
    left, right = sorted(set(words[:35])), sorted({w + " " for w in words[20:]})
    frames = [spark.createDataFrame([(1, w) for w in side], "day int, name string") for side in (left, right)]
    got = {(r.name, r.other): r.edits for r in names.similar_names(*frames, ["day"], edits).collect()}
    pairs = {(a, b): edit_distance(a.lower(), b.strip().lower()) for a in left for b in right}
    assert got == {p: d for p, d in pairs.items() if d <= edits}


def test_lost_counter_names_get_the_nearest_free_cell(spark):
    def cell(name, cnum="c1", day=DAY):
        return (day, name, cnum)

    dims = spark.createDataFrame([cell("NODE-0012"), cell("NODE-0013"), cell("NODE-0099", "c2"), cell("NODE-0500"), cell(None)], "partition_date string, ne_name string, cnum string")
    seen = ["node-0012 ", "NODE-0019", "NODE-0500", "NODE-0501", "OTHER"]
    rows = [dict(partition_date=DAY, ne_name=n, cnum="c1") for n in [*seen, "OTHER"]] + [dict(partition_date=DAY, ne_name="X", cnum=None)]
    got = {r.ne_name: (r.counter_rows, r.edits, r.candidates, r.proposal) for r in names.counter_name_repair(counters(spark, rows), dims).collect()}
    assert got == {
        "node-0012 ": (1, 0, ["NODE-0012"], "NODE-0012"),
        "NODE-0019": (1, 1, ["NODE-0012", "NODE-0013"], None),
        "NODE-0501": (1, 2, ["NODE-0012", "NODE-0013"], None),
        "OTHER": (2, None, [], None),
    }


def test_hour_slice_delivers_the_cohorts_sessions_as_a_second_table(spark, scratch):
    circles(spark).write.parquet(f"{scratch}/circle_registry.parquet")
    cell = dict(ecgi="999701256016", cell_id="256016", sap_id="I-AA-TOWN-ENB-0000001", enb_name="NODE1", sector="1", snapshot_date="20260511")
    inventory(spark, [cell]).write.parquet(f"{scratch}/cell_inventory.parquet")
    name = cells.cell_dimension(spark, scratch).first()
    base = dict(partition_date=DAY, qci="QCI9", ne_id="1", ne_name=name.ne_name, cnum=name.cnum, ipthruthpvodlbyte_kbytes=100, ipthruthpdltime_ms=500)
    counters(spark, [dict(base, event_time=f"{DAY} {h}:00:00") for h in (10, 11, 12)]).write.parquet(f"{scratch}/cell_counters.parquet")
    cohort(spark, ["1"]).write.parquet(f"{scratch}/cohort.parquet")
    rows = [dict(circle="alpha", partition_date=DAY, imsi=i, hour=h, end_cell_id=CELL) for i, h in [(1, "11"), (1, "12"), (2, "11")]]
    rows.append(dict(rows[0], circle="beta"))
    hourly(spark, rows).write.parquet(f"{scratch}/hourly_sessions.parquet")
    for _ in range(2):  # a re-run replaces
        assert [(r.hour, r.ipthruavg_kbps) for r in cells.hour_slice_throughput(spark, scratch).collect()] == [("11", 1600.0)]
    assert cells.hour_slice_throughput(spark, scratch, hour="09").count() == 0
    second = cells.cohort_hour_sessions(spark, scratch).collect()
    assert [(r.circle_code, r.imsi, r.hour, r.partition_date) for r in second] == [("AA", 1, "11", DAY)]


def test_scaled_clusters_do_not_depend_on_partitioning(spark):
    rng = random.Random(3)
    rows = [(i, 1, DAY, rng.gauss(20, 0.1), rng.gauss(70, 0.1), round(rng.expovariate(0.1), 2), rng.randint(0, 15), -rng.randint(60, 120)) for i in range(600)]
    df = spark.createDataFrame(rows, "session_id long, imsi long, partition_date string, end_latitude double, end_longitude double, usage double, last_cqi int, rsrp int")
    found = []
    for parts in (1, 4, 8, 13):
        model, out, _ = clustering.cluster_sessions(df.repartition(parts), scale=True)
        found.append(sorted(tuple(c) for c in model.clusterCenters()))
    assert all(f == found[0] for f in found)
    spread = out.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(clustering.FEATURES)], *[F.stddev(c).alias(f"s{i}") for i, c in enumerate(clustering.FEATURES)]).first()
    assert all(abs(m) < 1e-9 for m in spread[:5]) and all(abs(s - 1) < 1e-9 for s in spread[5:])
    constant = clustering.standardised(df.withColumn("rsrp", F.lit(-80)))
    assert constant.where("rsrp <> 0").count() == 0


def test_sessions_of_other_subscribers_go_before_the_shuffle(spark, monkeypatch):
    rows = [session(i, "10:00:00", "10:01:00", s1_u_upload_data_volume=5, s1_u_download_data_volume=6) | {"imsi": i % 4} for i in range(12)]
    found, semi_joins = [], []
    for limit in (0, 10):
        monkeypatch.setattr(usage, "BROADCAST_DEVICES", limit)
        df = usage.device_usage(sessions(spark, rows), registry(spark, ["1", "1", "3"]), circles(spark), DAY)
        found.append(sorted(map(tuple, df.collect())))
        below = df._jdf.queryExecution().optimizedPlan().toString().split("Aggregate [imsi", 1)[1]
        semi_joins.append(below.count("LeftSemi"))
    assert found[0] == found[1] == [(1, 66, "AA", DAY), (3, 33, "AA", DAY)]
    assert semi_joins == [1, 2]  # below the aggregation: circles, and devices if they are few


def test_the_latest_slot_is_found_in_the_latest_partitions(spark):
    def event(partition, at):
        return dict(partition_date=partition, event_time=at, priority=1)

    late = [event("2026-05-09", "2026-05-09 10:20:00"), event("2026-05-10", "2026-05-11 00:05:00"), event("2026-05-11", "2026-05-10 23:50:00"), event("2026-05-12", None)]
    assert roaming.latest_slot(events(spark, late)) == int(utc("2026-05-11 00:00:00").timestamp())
    only_late = [event("2026-05-12", "2026-05-10 08:00:00"), event("2026-05-11", None), event("2026-05-10", "2026-05-10 09:59:59")]
    assert roaming.latest_slot(events(spark, only_late)) == int(utc("2026-05-10 09:45:00").timestamp())
    with pytest.raises(ValueError):
        roaming.latest_slot(events(spark, [event("2026-05-12", None)]))


def test_new_jobs_match_sql(spark, sf001):
    from sqlcheck import diff

    from cellscope.plans import network

    for fn, sql in [(network.cell_peak_load, network.CELL_PEAK_LOAD_SQL), (network.session_throughput, network.SESSION_THROUGHPUT_SQL),
                    (cells.counter_name_repair, cells.COUNTER_NAME_REPAIR_SQL), (cells.hour_slice_throughput, cells.HOUR_SLICE_THROUGHPUT_SQL)]:
        assert diff(fn(spark, sf001), sql, sf001) is None, fn.__name__
