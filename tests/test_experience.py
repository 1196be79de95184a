from cellscope.operators import experience
from helpers import hourly

DAY = "2026-05-11"
SUB = 999701000000001


def _row(cell="999701000256016", hour="10", env="indoor", tot=60, **kw):
    # Made-up hourly session rows.
    base = dict(circle="alpha", partition_date=DAY, imsi=SUB, end_cell_id=cell, hour=hour, environment=env,
                cnt_sessions=1, tot_duration=tot, voice_duration=0, rsrp_data_good_duration=10,
                rsrp_data_average_duration=10, rsrp_data_poor_duration=0, misc="LTE;web;a", misc1="0;0;0;0;0")
    base.update(kw)
    return base


def test_unpack_and_tag(spark):
    rows = [_row(misc="a", misc1=None, env="outdoor stationary"), _row(misc="a;b;c", misc1="1;;3", env="Indoor"),
            _row(env=None)]
    got = [(r.misc2, r.misc1_split, r.env_tag) for r in experience.unpack(hourly(spark, rows)).collect()]
    assert got == [(None, None, "in"), ("b", ["1", "", "3"], "out"), ("web", ["0", "0", "0", "0", "0"], "out")]


def test_cell_hours_null_part_voids_coverage(spark):
    rows = [_row(rsrp_data_good_duration=None, rsrp_data_average_duration=10, rsrp_data_poor_duration=5,
                 misc1="0;0;0;0;x"), _row(env="unknown")]
    r = experience.cell_hours(hourly(spark, rows)).collect()
    assert len(r) == 1
    assert (r[0].total_rrc_duration_rsrp, r[0].bad_rsrp_rrc_duration_rsrp, r[0].voice_any_condition_duration) == (0, 5, 0.0)


def _tp(spark, rows):
    return spark.createDataFrame(rows, "partition_date string, hour string, end_cell_id string, ipthruavg_kbps double")


def test_summary_flags_and_duplicated_throughput(spark):
    sessions = experience.unpack(hourly(spark, [_row(hour="10", tot=60), _row(hour="11", env="mobile", tot=30,
                                                                              misc1="0;0;0;0;7")]))
    tp = _tp(spark, [(DAY, "10", "999701000256016", 1000.0), (DAY, "10", "999701000256016", 1500.0),
                     (DAY, "11", "999701000256016", 2030.0)])
    r = experience.experience_summary(sessions, tp, "alpha").first()
    assert (r.IND_hsi_sec, r.IND_bad_hsi_1M_sec, r.IND_bad_hsi_2M_sec) == (120, 60, 120)
    assert (r.MOB_hsi_sec, r.MOB_bad_hsi_2M_sec, r.MOB_bad_voice_sec) == (30, 0, 7.0)
    assert list(r.IND_bad_hsi_1M_hours) == ["10"] and list(r.MOB_bad_voice_hours) == ["11"]
    assert list(r.ODS_bad_hsi_1M_hours) == [] and r.ODS_hsi_sec == 0
    assert r.dominant_env == "IND" and r.circle == "alpha"


def test_bad_hours_of_all_kinds_come_from_one_set(spark):
    other = "999701000256017"
    rows = [_row(hour="11", misc1="0;0;0;0;7"), _row(hour="10", rsrp_data_poor_duration=5), _row(cell=other, hour="10"), _row(hour="x", env="mobile"),
            _row(hour=None, rsrp_data_poor_duration=5), _row(hour="09", rsrp_data_poor_duration=-5), _row(imsi=None, hour="12", rsrp_data_poor_duration=5)]
    tp = _tp(spark, [(DAY, "10", "999701000256016", 1000.0), (DAY, "10", other, 2000.0), (DAY, "11", "999701000256016", 2000.0), (DAY, "x", "999701000256016", 9.0)])
    df = experience.experience_summary(experience.unpack(hourly(spark, rows * 2).repartition(3)), tp, "alpha")
    got = {r.imsi: {c: r[c] for c in df.columns if c.endswith("_hours") and r[c]} for r in df.collect()}
    assert got == {
        SUB: {"IND_bad_hsi_1M_hours": ["10"], "IND_bad_hsi_2M_hours": ["10", "11"], "IND_bad_coverage_hours": ["10"], "IND_bad_voice_hours": ["11"],
              "MOB_bad_hsi_1M_hours": ["x"], "MOB_bad_hsi_2M_hours": ["x"]},
        None: {"IND_bad_coverage_hours": ["12"]},
    }
    assert df._jdf.queryExecution().optimizedPlan().toString().count("collect_set(") == 1


def test_dominant_environment_tie_is_null(spark):
    rows = [_row(env="indoor", tot=10), _row(env="outdoor stationary", tot=10), _row(env="mobile", tot=3)]
    sessions = experience.unpack(hourly(spark, rows))
    r = experience.experience_summary(sessions, _tp(spark, []), "alpha").first()
    assert r.dominant_env is None


def test_percentages(spark):
    sessions = experience.unpack(hourly(spark, [_row(tot=0, voice_duration=0)]))
    s = experience.experience_summary(sessions, _tp(spark, []), "alpha")
    r = experience.bad_experience_pct(s).first()
    assert r.IND_bad_hsi_1M_pct is None and r.IND_bad_cv_pct == 0.0


def test_most_used_cell_tie_goes_to_lower_cell(spark):
    rows = [_row(cell="999701000256017", tot=60), _row(cell="999701000256016", tot=60),
            _row(cell="999701000256099", env="mobile", tot=90), _row(cell="999701000256016", env="mobile", tot=10)]
    dim = spark.createDataFrame(
        [("999701000256016", "NE1", "cNum0", "2300c1", "JC1"), ("999701000256017", "NE1", "cNum1", "2300c1", "JC1")],
        "end_cell_id string, ne_name string, cnum string, band string, jc_sapid string",
    )
    r = experience.most_used_cells(hourly(spark, rows), dim).first()
    assert list(r.IND_ne_name_cnum_band) == ["NE1-cNum0[2300c1]"]
    # The mobile winner is missing from the inventory: no runner-up replaces it.
    assert list(r.MOB_ne_name_cnum_band) == [] and list(r.MOB_jc_sapid) == []


def test_duration_cohort_bounds_inclusive(spark):
    rows = [_row(imsi=1, tot=3600), _row(imsi=2, tot=7200), _row(imsi=3, tot=7201), _row(imsi=4, tot=3599), _row(imsi=None)]
    got = [r.imsi for r in experience.duration_cohort(hourly(spark, rows), "alpha", DAY).collect()]
    assert got == [1, 2]


def test_experience_jobs_match_sql_at_sf001(spark, sf001):
    from sqlcheck import diff

    from cellscope.plans import experience as jobs

    for fn, sql in [(jobs.experience_summary, jobs.EXPERIENCE_SUMMARY_SQL),
                    (jobs.most_used_cells, jobs.MOST_USED_CELLS_SQL),
                    (jobs.network_experience_summary, jobs.NETWORK_EXPERIENCE_SUMMARY_SQL),
                    (jobs.poor_coverage_cells, jobs.POOR_COVERAGE_CELLS_SQL),
                    (jobs.network_bad_experience_pct, jobs.NETWORK_BAD_EXPERIENCE_PCT_SQL)]:
        assert diff(fn(spark, sf001), sql, sf001) is None, fn.__name__



def test_inline_cohort_types_and_drops_junk(spark):
    # Made-up subscriber numbers.
    got = experience.inline_cohort(spark, [(" 999701000000001", "555"), ("abc", None), ("999701000000002", "556")])
    assert [(r.imsi, r.msisdn) for r in got.collect()] == [(999701000000001, "555"), (999701000000002, "556")]
