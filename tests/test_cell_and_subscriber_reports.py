"""Silent cells, cell impact, tagged shares and journeys on rows whose results were worked out by hand."""

import pytest
from cellscope.operators import cells, experience
from helpers import circles, counters, hourly, inventory, sessions, utc

DAY, NEXT = "2026-05-11", "2026-05-12"
A, B, C = "999701000256016", "999701000256017", "999701000256018"


def _cell(cell_id, stamp):
    # Made-up inventory rows; local ids 16, 17 and 18 are cNum0, cNum1 and cNum2.
    return dict(ecgi="999701" + cell_id, cell_id=cell_id, sap_id="I-AA-CTYA-ENB-0000001", enb_name="NODE1", sector="1", snapshot_date=stamp)


def test_silent_cells(spark):
    stock = [_cell(c, d) for c in ("256016", "256017", "256018") for d in ("20260511", "20260512")]
    dims = cells.all_circle_dimensions(inventory(spark, [*stock, stock[0]]), circles(spark), None)
    number = {r.end_cell_id: r.cnum for r in dims.collect()}
    on_air = sessions(spark, [dict(session_id=1, partition_date=DAY, end_cell_id=A), dict(session_id=2, partition_date=DAY)])
    used = hourly(spark, [dict(partition_date=NEXT, end_cell_id=C)])
    sent = counters(spark, [dict(partition_date=DAY, ne_name="I-AA-CTYA-ENB-0000001", cnum=number[B], qci="QCI5")])
    got = sorted(tuple(r) for r in cells.silent_cells(dims, on_air, used, sent).collect())
    name = ["I-AA-CTYA-ENB-0000001"]
    assert got == [("AA", DAY, C, name, None), ("AA", NEXT, A, name, DAY), ("AA", NEXT, B, name, DAY)]


def _hour(imsi, cell=A, hour="10", tot=60, poor=0, voice="0", **more):
    # Made-up hourly rows.
    return dict(circle="alpha", partition_date=DAY, imsi=imsi, end_cell_id=cell, hour=hour, tot_duration=tot, rsrp_data_poor_duration=poor,
                misc1=f"0;0;0;0;{voice}") | more


def _throughput(spark, rows):
    return spark.createDataFrame([("alpha", DAY, *r) for r in rows], "circle string, partition_date string, hour string, end_cell_id string, ipthruavg_kbps double")


def test_cell_impact(spark):
    rows = [_hour(1), _hour(1), _hour(2, hour="11"), _hour(3, tot=None), _hour(4, hour="11", poor=5), _hour(5, hour="11", voice="2.5"),
            _hour(6, hour="11", voice="NaN"), _hour(7, cell=B, poor=1), _hour(8, cell=C, poor=1), _hour(None), _hour(9, cell=None)]
    slow = _throughput(spark, [("10", A, 1023.0), ("10", A, 500.0), ("11", A, 1024.0)])
    got = {r.end_cell_id: r for r in experience.cell_impact(hourly(spark, rows), slow).collect()}
    a = got[A]
    assert (a.subscribers, a.harmed, a.hsi_sec, a.slow_sec, a.poor_sec, a.bad_voice_sec, a.impact_rank) == (6, 3, 360, 120, 5, 2.5, 1)
    assert (got[B].impact_rank, got[C].impact_rank, len(got)) == (2, 3, 3)


def test_shares_by_in_and_out_tag(spark):
    voice = dict(voice_duration=8, rsrp_data_good_duration=3, rsrp_data_average_duration=3)
    rows = [_hour(1, environment="indoor", tot=30, poor=2, voice="1", **voice), _hour(1, environment="outdoor stationary", hour="11", tot=60),
            _hour(1, environment=None, poor=4), _hour(1, environment="mobile", tot=10, voice="5d")]
    speeds = _throughput(spark, [("10", A, 2047.9), ("11", A, 2048.0)])
    r = experience.tagged_experience_pct(experience.unpack(hourly(spark, rows)), speeds).first()
    assert (r.in_hsi_sec, r.in_bad_hsi_sec, r.in_bad_hsi_pct) == (90, 30, 33.3)
    assert (r.in_coverage_sec, r.in_bad_coverage_sec, r.in_bad_cv_pct) == (8, 2, 25.0)
    assert (r.in_voice_sec, r.in_bad_voice_sec, r.in_bad_voice_pct) == (8, 1.0, 12.5)
    assert (r.out_hsi_sec, r.out_bad_hsi_sec, r.out_bad_hsi_pct) == (70, 70, 100.0)
    assert (r.out_coverage_sec, r.out_bad_coverage_sec, r.out_bad_cv_pct, r.out_bad_voice_sec, r.out_bad_voice_pct) == (0, 4, None, 0.0, None)


def test_reports_match_sql_at_sf001(spark, sf001):
    from sqlcheck import diff

    from cellscope.plans import cells as cell_jobs
    from cellscope.plans import experience as experience_jobs
    from cellscope.plans import network as network_jobs

    for fn, sql in [(cell_jobs.silent_cells, cell_jobs.SILENT_CELLS_SQL),
                    (experience_jobs.in_out_experience_pct, experience_jobs.IN_OUT_EXPERIENCE_PCT_SQL),
                    (experience_jobs.cell_experience_impact, experience_jobs.CELL_EXPERIENCE_IMPACT_SQL),
                    (network_jobs.subscriber_journeys, network_jobs.SUBSCRIBER_JOURNEYS_SQL)]:
        assert diff(fn(spark, sf001), sql, sf001) is None, fn.__name__
