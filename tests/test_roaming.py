from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from cellscope.operators import roaming
from helpers import events

SLOT = "2026-05-11 08:00:00"


def _ev(time, proc="2", reason=None, partner="P1", priority=1, day=None):
    return {"partition_date": day or time[:10], "event_time": time, "received_at": datetime(2026, 5, 11, tzinfo=timezone.utc),
            "priority": priority, "plmn_operator": partner, "roamingprocedure": proc, "failure_reason": reason}


def _burst(slot_start: str, n: int, proc="2", reason=None, partner="P1"):
    """``n`` events spread over the slot starting at ``slot_start`` (made-up traffic)."""
    t0 = datetime.strptime(slot_start, "%Y-%m-%d %H:%M:%S")
    return [_ev((t0 + timedelta(seconds=1 + i % 800)).strftime("%Y-%m-%d %H:%M:%S"), proc, reason, partner) for i in range(n)]


def test_lookback_is_exclusive_and_slots_floor(spark):
    rows = [_ev("2026-05-11 07:00:00"), _ev("2026-05-11 07:00:01"), _ev("2026-05-11 08:14:59"), _ev("2026-05-11 08:15:00")]
    k = roaming.slot_kpis(events(spark, rows), after=roaming.slot_epoch(SLOT) - 3600)
    got = sorted((r.slot15.strftime("%H:%M:%S"), r.attempt_current_lucs) for r in k.collect())
    assert got == [("07:00:00", 1), ("08:00:00", 1), ("08:15:00", 1)]


def test_bad_rows_are_dropped(spark):
    rows = [_ev("2026-05-11 08:00:05", priority=0), _ev("2026-05-11 08:00:05", priority=None),
            _ev("2026-05-11T08:00:05"), _ev("2026-05-11 08:00:05.250"), _ev("2026-02-30 08:00:05", day="2026-05-11"),
            _ev("2026-05-11 08:00:05")]
    assert roaming.slot_kpis(events(spark, rows)).first().attempt_current_lucs == 1


def test_success_rate(spark):
    rows = _burst(SLOT, 81) + _burst(SLOT, 9, reason="OTHERS_UNKNOWN") + _burst(SLOT, 10, reason="FAIL_TIMEOUT_PROBE")
    r = roaming.slot_kpis(events(spark, rows)).first()
    assert (r.attempt_current_lucs, r.Total_Failure_current_lucs, r.TIMEOUT_current_lucs) == (100, 9, 10)
    assert r.success_Rate_current_lucs == 90.0
    only_timeouts = roaming.slot_kpis(events(spark, _burst(SLOT, 10, reason="FAIL_TIMEOUT_PROBE"))).first()
    assert only_timeouts.success_Rate_current_lucs is None


def _history(spark, counts, **kw):
    """Alert of the last slot for attempt counts of four consecutive slots ending at SLOT."""
    t0 = datetime.strptime(SLOT, "%Y-%m-%d %H:%M:%S") - timedelta(seconds=2700)
    rows = []
    for i, n in enumerate(counts):
        if n:
            rows += _burst((t0 + timedelta(seconds=900 * i)).strftime("%Y-%m-%d %H:%M:%S"), n)
    return roaming.alerts(events(spark, rows), SLOT, **kw).first()


def test_attempt_drop_limits_are_strict(spark):
    assert _history(spark, [111, 111, 111, 100]).isIuCSaffected == "Y"
    assert _history(spark, [110, 111, 111, 100]).isIuCSaffected == "N"
    assert _history(spark, [99, 99, 99, 50]).isIuCSaffected == "N"


def test_third_slot_volume_is_guarded_only_when_strict(spark):
    # Rates (m3, m2, m1, now) = 100, 99, 99, 90 with attempts 1, 100, 100, 100.
    t0 = datetime.strptime(SLOT, "%Y-%m-%d %H:%M:%S")
    rows = _burst((t0 - timedelta(seconds=2700)).strftime("%Y-%m-%d %H:%M:%S"), 1)
    for k, fails in ((2, 1), (1, 1), (0, 10)):
        start = (t0 - timedelta(seconds=900 * k)).strftime("%Y-%m-%d %H:%M:%S")
        rows += _burst(start, 100 - fails) + _burst(start, fails, reason="FAIL_NW_UDTS_LINK_FAILURE")
    df = events(spark, rows)
    r = roaming.alerts(df, SLOT).first()
    assert (r.sr_cs_m3, r.sr_cs_m2, r.sr_cs_m1, r.success_Rate_current_lucs) == (100.0, 99.0, 99.0, 90.0)
    assert r.isCSSRaffected == "Y"
    assert roaming.alerts(df, SLOT, strict_history=True).first().isCSSRaffected == "N"


def test_zero_attempt_needs_the_current_row(spark):
    # A partner with only PS traffic now has CS attempts 0 after two busy slots.
    t0 = datetime.strptime(SLOT, "%Y-%m-%d %H:%M:%S")
    rows = _burst((t0 - timedelta(seconds=1800)).strftime("%Y-%m-%d %H:%M:%S"), 5)
    rows += _burst((t0 - timedelta(seconds=900)).strftime("%Y-%m-%d %H:%M:%S"), 5)
    rows += _burst(SLOT, 3, proc="23")
    r = roaming.alerts(events(spark, rows), SLOT).first()
    assert (r.attempt_current_lucs, r.iu_cs_attempts_m1, r.iu_cs_attempts_m2, r.isIuCSzero) == (0, 5, 5, "Y")


def test_silent_partner_only_alerts_when_gap_filled(spark):
    t0 = datetime.strptime(SLOT, "%Y-%m-%d %H:%M:%S")
    rows = []
    for k in (3, 2, 1):
        rows += _burst((t0 - timedelta(seconds=900 * k)).strftime("%Y-%m-%d %H:%M:%S"), 60)
    df = events(spark, rows)
    assert roaming.alerts(df, SLOT).count() == 0
    r = roaming.alerts_gap_filled(df, SLOT).first()
    assert (r.attempt_current_lucs, r.iu_cs_attempts_m1, r.isIuCSzero) == (0, 60, "Y")


def test_backfill_equals_single_slot_runs(spark, sf0001):
    from cellscope.plans.feeds import Feeds

    ev = Feeds(spark, sf0001).roaming_lu_events
    hist = roaming.alerts_history(ev).cache()
    slots = [r.slot15 for r in hist.select("slot15").distinct().orderBy("slot15").collect()]
    picks = slots[:: max(1, len(slots) // 6)] + [slots[-1]]
    for s in picks:
        one = roaming.alerts(ev, s.strftime("%Y-%m-%d %H:%M:%S"), min_attempts=1)
        many = roaming.alerts_history(ev, min_attempts=1).where(F.col("slot15") == F.lit(s))
        a = sorted(map(tuple, one.collect()))
        b = sorted(map(tuple, many.collect()))
        assert a == b, s


def test_roaming_sql_matches_at_sf001(spark, sf001):
    from sqlcheck import diff

    from cellscope.plans import roaming as jobs

    for fn, sql in [(jobs.roaming_alerts, jobs.ROAMING_ALERTS_SQL),
                    (jobs.roaming_alerts_gap_filled, jobs.ROAMING_ALERTS_GAP_FILLED_SQL),
                    (jobs.partner_daily_summary, jobs.PARTNER_DAILY_SUMMARY_SQL),
                    (jobs.roaming_alerts_backfill, jobs.ROAMING_ALERTS_BACKFILL_SQL),
                    (jobs.roaming_day_over_day, jobs.ROAMING_DAY_OVER_DAY_SQL)]:
        assert diff(fn(spark, sf001), sql, sf001) is None, fn.__name__


def test_validation_statuses(spark):
    rows = [_ev("2026-05-11 08:00:05", priority=0), _ev("2026-05-11T08:00:05"),
            _ev("2026-05-10 23:59:59", day="2026-05-11"), _ev("2026-05-11 08:00:05"), _ev("2026-05-11 08:00:05")]
    c = roaming.validation_counts(roaming.classify_events(events(spark, rows)), events(spark, rows).columns)
    got = {r.status: (r.row_count, r.distinct_rows) for r in c.collect()}
    assert got == {"bad_priority": (1, 1), "bad_time": (1, 1), "late": (1, 1), "ok": (2, 1)}


def test_approx_roamers_within_five_percent(spark, sf001):
    from cellscope.plans.feeds import Feeds

    ev = Feeds(spark, sf001).roaming_lu_events
    approx = roaming.partner_roamers(ev)
    exact = ev.where(F.col("imsi").isNotNull()).groupBy("plmn_operator", "partition_date").agg(
        F.count_distinct("imsi").alias("exact"))
    j = approx.join(exact, [approx.plmn_operator.eqNullSafe(exact.plmn_operator),
                            approx.partition_date == exact.partition_date])
    for r in j.collect():
        assert abs(r.roamers - r.exact) <= 0.05 * r.exact
