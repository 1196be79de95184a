"""Reports over the small made-up feeds, against results worked out by hand."""

import pytest
from worked_feeds import A1, A2, B1, DAY, MIB, NEXT, ONE, THREE, TWO, write_feeds

from cellscope.plans import cells, clustering, experience, network, roaming, usage


@pytest.fixture(scope="module")
def feeds(spark, tmp_path_factory):
    return write_feeds(spark, str(tmp_path_factory.mktemp("feeds")))


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_counters_meet_the_inventory(spark, feeds):
    slow, fast, other = (A1, "09", 1000.0), (A1, "10", 4000.0), (A2, "09", 3000.0)  # (500 + 1500) kB in 16 s, 4000 and 3000 in 8 s
    hour = ("end_cell_id", "hour", "ipthruavg_kbps")
    assert rows(cells.cell_throughput(spark, feeds, circle="AA", day=DAY), *hour) == [slow, fast, other]
    assert rows(cells.low_throughput_cell_hours(spark, feeds, day=DAY), *hour, "below_1m") == [(*slow, 1)]
    both = cells.data_voice_cell_throughput(spark, feeds)  # cell 2 with its voice counters: 4000 kB in 16 s
    assert rows(both, "circle_code", *hour) == [("AA", *slow), ("AA", *fast), ("AA", A2, "09", 2000.0), ("BB", B1, "09", 700.0)]
    assert rows(cells.cell_throughput_history(spark, feeds), "partition_date", *hour, "valid_from") == [
        *((DAY, *x, "20260511") for x in (slow, fast, other)), (NEXT, B1, "09", 700.0, "20260511"),
    ]
    summary = cells.band_throughput_summary(spark, feeds, day=DAY)
    assert rows(summary, "hour", "cell_hours", "avg_kbps", "min_kbps", "max_kbps", "low_share") == [("09", 2, 2000.0, 1000.0, 3000.0, 0.5), ("10", 1, 4000.0, 4000.0, 4000.0, 0.0)]
    match = cells.counter_inventory_match(spark, feeds, day=DAY)
    assert rows(match, "circle_code", "groups", "distinct_cells") == [("AA", 3, 2), (None, 1, 1)]


def test_cells_inside_a_box_include_its_edges(spark, feeds):
    box = lambda **at: rows(cells.cells_in_box(spark, feeds, circle="AA", day=DAY, **at), "end_cell_id")
    assert box(south=28.0, north=28.1, west=76.0, east=77.0) == [(A1,)]
    assert box(south=27.0, north=29.0, west=76.0, east=76.9) == []


def test_cohort_sessions_repeat_for_a_subscriber_listed_twice(spark, feeds):
    got = experience.cohort_sessions(spark, feeds, circle="AA", day=DAY)
    once = [("09", A1, "in", "video", 600), ("10", A1, "out", "video", 400), ("10", A2, "in", "video", 900)]
    assert rows(got, "hour", "end_cell_id", "env_tag", "misc2", "tot_duration") == sorted(once * 2)
    assert {r.imsi for r in got.collect()} == {ONE}


def test_subscriber_and_cell_reports(spark, feeds):
    top = experience.top_cells_per_subscriber(spark, feeds)
    assert rows(top, "imsi", "cell_rank", "end_cell_id", "dwell") == [(ONE, 1, A1, 1000), (ONE, 2, A2, 900), (TWO, 1, B1, 5000), (TWO, 2, A1, 200)]
    voice = experience.voice_quality_by_cell(spark, feeds)
    assert rows(voice, "end_cell_id", "voice_sec", "bad_voice_sec", "bad_voice_share", "subscribers") == [(A1, 180, 30.0, 30 / 180, 2), (A2, 60, 0.0, 0.0, 1), (B1, 60, 0.0, 0.0, 1)]
    shares = experience.dominant_environment_share(spark, feeds)
    assert rows(shares, "circle", "dominant_env", "subscribers", "share") == [("alpha", "IND", 1, 0.5), ("alpha", "ODS", 1, 0.5), ("beta", "IND", 1, 1.0)]


def test_device_usage_counts_repeated_sessions_and_listings(spark, feeds):
    gib = lambda mib: mib / 1024
    pivot = usage.iot_usage_day_pivot(spark, feeds)
    assert rows(pivot, "*") == [("AA", 1, gib(2 * 6), 1, gib(2 * 1)), ("BB", 2, gib(2 * 2 + 4), None, None)]
    activity = usage.iot_device_activity(spark, feeds)
    assert rows(activity, "imsi", "active_days", "circles", "total_bytes", "seen") == [
        (ONE, 2, ["AA", "BB"], 9 * MIB, True), (999701000000009, 0, [], 0, False), (TWO, 1, ["BB"], 4 * MIB, True),
    ]


def test_network_scorecards(spark, feeds):
    kpis = network.circle_daily_kpis(spark, feeds)
    assert rows(kpis, "*") == [
        ("AA", DAY, 4, 2, 8 * MIB, -85.0, 0.0, 10.0), ("AA", NEXT, 1, 1, MIB, -85.0, 0.0, 10.0), ("BB", DAY, 2, 2, 6 * MIB, -100.0, 0.5, 7.5),
    ]
    top = network.top_data_subscribers(spark, feeds)
    assert rows(top, "circle", "partition_date", "usage_rank", "imsi", "bytes") == [
        ("AA", DAY, 1, ONE, 6 * MIB), ("AA", NEXT, 1, ONE, MIB), ("BB", DAY, 1, TWO, 4 * MIB), ("BB", DAY, 2, ONE, 2 * MIB),
    ]
    signal = network.signal_quality_distribution(spark, feeds)
    assert rows(signal, "*") == [("AA", "indoor", "good", "high", 3, 1.0), ("BB", "indoor", "poor", "low", 1, 0.5), ("BB", "mobile", "good", "high", 1, 0.5)]
    load = network.cell_session_load(spark, feeds)
    assert rows(load, "end_cell_id", "partition_date", "hour", "sessions", "subscribers", "volume_bytes") == [
        (A1, DAY, 8, 1, 0, 2 * MIB), (A1, DAY, 9, 2, 1, 6 * MIB), (A1, NEXT, 7, 1, 1, MIB), (A2, DAY, 20, 1, 1, 0), (B1, DAY, 12, 2, 2, 6 * MIB),
    ]


def test_travel_and_clean_sessions(spark, feeds):
    away = network.travelling_subscribers(spark, feeds)
    assert rows(away, "*") == [(ONE, DAY, "AA", ["BB"], 1, 3)]
    split = network.home_vs_visited_usage(spark, feeds)
    assert rows(split, "*") == [("AA", DAY, 6 * MIB, 2 * MIB, 1, 1), ("AA", NEXT, MIB, 0, 1, 0), ("BB", DAY, 4 * MIB, 0, 1, 0)]
    clean = network.radio_sessions_clean(spark, feeds)
    assert rows(clean, "session_id", "copies", "usable_for_usage", "usable_for_location") == [
        (1, 2, True, True), (2, 1, True, True), (3, 1, True, True), (4, 1, False, False), (5, 1, True, True), (6, 1, False, False),
    ]


def test_location_updates_by_outcome(spark, feeds):
    got = roaming.partner_failure_breakdown(spark, feeds)
    assert rows(got, "*") == [("P", DAY, "CS", None, 2, 1.0), ("P", DAY, "PS", "SYSTEM FAILURE", 1, 1.0), ("Q", DAY, "OTHER", None, 1, 1.0)]


def test_features_and_centres_of_few_points(spark, feeds, scratch):
    features = clustering.session_features(spark, feeds, imsi=ONE, day=DAY)
    assert rows(features, "session_id", "features") == [(1, [28.0, 77.0, 3.0, 10.0, -85.0])] * 2 + [(2, [28.0, 77.0, 2.0, 5.0, -115.0])]
    assert clustering.session_features(spark, feeds, imsi=THREE, day=DAY).count() == 0
    centres = clustering.kmeans_centres(spark, feeds, imsi=ONE, day=DAY, model_path=f"{scratch}/model")
    assert rows(centres.drop("cluster"), "*") == [(28.0, 77.0, 2.0, 5.0, -115.0, 1), (28.0, 77.0, 3.0, 10.0, -85.0, 2)]
    alone = clustering.kmeans_centres(spark, feeds, imsi=ONE, day=NEXT, model_path=f"{scratch}/one")
    assert rows(alone.drop("cluster"), "*") == [(28.0, 77.0, 1.0, 10.0, -85.0, 1)]
