"""Roaming jobs: slot KPIs, single-slot alerts, alert history, partner reports.

The default slot is the latest 15-minute slot holding a usable event.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.functions.time import DAY_SECONDS, date_of_seconds
from cellscope.operators import levels
from cellscope.operators import roaming as ops
from cellscope.plans.feeds import Feeds
from cellscope.session import table_dir
from cellscope.sources import sinks


def latest_slot(events: DataFrame) -> int:
    """Epoch seconds of the latest slot with a usable event.

    Looks at the latest two daily partitions, and at earlier ones only while they
    could hold a later event: by a fast clock, events reach into the day after
    their partition, but no further.
    """
    days = sorted((r[0] for r in events.select("partition_date").distinct().collect()), reverse=True)
    latest = None
    for at in range(0, len(days), 2):
        seen = days[at : at + 2]
        found = ops.usable_events(events, seen).agg(F.max("t")).first()[0]
        latest = max((t for t in (latest, found) if t is not None), default=None)
        if latest is not None and latest >= ops.slot_epoch(f"{seen[-1]} 00:00:00") + DAY_SECONDS:
            break
    if latest is None:
        raise ValueError("no usable roaming events")
    return int(latest - latest % ops.SLOT_SECONDS)


def roaming_slot_kpis(
    spark: SparkSession,
    data_dir: str,
    partitions: Iterable[str] | None = None,
    after: int | None = None,
    before: int | None = None,
) -> DataFrame:
    """Attempts, failures, timeouts and success rates per partner and slot (default: every partition)."""
    return ops.slot_kpis(Feeds(spark, data_dir).roaming_lu_events, partitions, after, before)


def roaming_alerts(spark: SparkSession, data_dir: str, current_slot=None, min_attempts: int = 50) -> DataFrame:
    """Partner indicators, history and eight Y/N flags for one slot."""
    events = Feeds(spark, data_dir).roaming_lu_events
    slot = current_slot if current_slot is not None else latest_slot(events)
    return ops.alerts(events, slot, min_attempts=min_attempts)


def roaming_alerts_gap_filled(spark: SparkSession, data_dir: str, current_slot=None, min_attempts: int = 50) -> DataFrame:
    """Alerts for one slot with empty slots as zeros and every history guard applied."""
    events = Feeds(spark, data_dir).roaming_lu_events
    slot = current_slot if current_slot is not None else latest_slot(events)
    return ops.alerts_gap_filled(events, slot, min_attempts=min_attempts)


def roaming_level_changes(spark: SparkSession, data_dir: str, min_gain: float = levels.MIN_GAIN) -> DataFrame:
    """When a partner's failure rate or share of traffic changed lastingly, slow declines included."""
    return levels.level_changes(Feeds(spark, data_dir).roaming_lu_events, min_gain)


def roaming_alerts_backfill(
    spark: SparkSession,
    data_dir: str,
    days: Iterable[str] | None = None,
    history_table: str | None = None,
    min_attempts: int = 50,
) -> DataFrame:
    """Alerts for every slot of ``days`` (default: every day with usable events), as a history table.

    The history is written partitioned by day; re-running a day replaces it
    (as a new version of the table, read with
    :func:`cellscope.sources.sinks.read_current`).
    """
    events = Feeds(spark, data_dir).roaming_lu_events
    days = None if days is None else list(days)
    hist = ops.alerts_history(events, days=days, min_attempts=min_attempts)
    out = hist.withColumn("day", date_of_seconds(F.unix_seconds("slot15")))
    table = history_table or table_dir(spark, "roaming_alert_history", data_dir)
    if days is None:
        # A partition can hold slots of its own day and, by a fast clock, of the next.
        days_held = events.select(F.explode(F.array("partition_date", F.date_add(F.to_date("partition_date"), 1).cast("string"))).alias("day"))
        covered = sinks.with_known_scope(days_held.distinct(), table)
    else:
        covered = spark.createDataFrame([(d,) for d in days], "day string")
    version, attempt = sinks.publish(out, table, ["day"], scope=covered)
    return sinks.read_written(spark, table, out.schema, version, attempt).select(*ops.ALERT_COLUMNS)


def roaming_incidents(spark: SparkSession, data_dir: str, min_attempts: int = 50) -> DataFrame:
    """Each partner's flagged slots joined into incidents with start, end, alerts and traffic, over every day."""
    return ops.incidents(ops.alerts_history(Feeds(spark, data_dir).roaming_lu_events, min_attempts=min_attempts))


def roaming_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner slot KPIs next to the same slot a day earlier, with attempt ratios and rate changes."""
    return ops.day_over_day(ops.slot_kpis(Feeds(spark, data_dir).roaming_lu_events))


def partner_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome counts and shares per partner, event day, procedure and failure reason."""
    return ops.failure_breakdown(Feeds(spark, data_dir).roaming_lu_events)


def partner_daily_summary(spark: SparkSession, data_dir: str, min_attempts: int = 50) -> DataFrame:
    """Daily partner scorecard: attempts, failures, timeouts, success rates and the worst CS slot."""
    return ops.daily_summary(Feeds(spark, data_dir).roaming_lu_events, min_attempts)


def roaming_events_validate(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Status counts per partition; rejected rows are written to a quarantine table.

    Usable rows (``ok`` and ``late``) are available with their parsed time
    through :func:`cellscope.operators.roaming.classify_events`.
    """
    events = Feeds(spark, data_dir).roaming_lu_events
    classified = ops.classify_events(events)
    rejected = classified.where(F.col("status").isin("bad_priority", "bad_time")).drop("t")
    # A re-run replaces the quarantine of the partitions it read (a new version; nothing is deleted).
    sinks.publish(rejected, quarantine or table_dir(spark, "roaming_quarantine", data_dir), ["partition_date"],
                  scope=events.select("partition_date"))
    return ops.validation_counts(classified, events.columns)


def approx_partner_roamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct inbound roamers per partner and partition."""
    return ops.partner_roamers(Feeds(spark, data_dir).roaming_lu_events)


# ---------------------------------------------------------------------------
# reference SQL (DuckDB) for the roaming jobs

_EVENTS_CTE = r"""
ev AS (
  SELECT *, CAST(epoch(try_strptime(event_time, '%Y-%m-%d %H:%M:%S')) AS BIGINT) AS t
  FROM roaming_lu_events
  WHERE priority IS NOT NULL AND priority <> 0
    AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
),
ok AS (SELECT * FROM ev WHERE t IS NOT NULL)
"""

_COUNTS = r"""
  count(*) FILTER (WHERE roamingprocedure = '2') AS attempt_current_lucs,
  count(*) FILTER (WHERE roamingprocedure = '23') AS attempt_current_lups,
  count(*) FILTER (WHERE roamingprocedure = '2' AND failure_reason IN ({fails})) AS Total_Failure_current_lucs,
  count(*) FILTER (WHERE roamingprocedure = '2' AND failure_reason = 'FAIL_TIMEOUT_PROBE') AS TIMEOUT_current_lucs,
  count(*) FILTER (WHERE roamingprocedure = '23' AND failure_reason IN ({fails})) AS Total_Failure_current_lups,
  count(*) FILTER (WHERE roamingprocedure = '23' AND failure_reason = 'FAIL_TIMEOUT_PROBE') AS TIMEOUT_current_lups
""".format(fails=", ".join(f"'{r}'" for r in ops.FAILURE_REASONS))


def _rate_sql(f: str, a: str, t: str) -> str:
    x = f"(1 - {f} / NULLIF({a} - {t}, 0)) * 100"
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)"


_RATES = (
    _rate_sql("Total_Failure_current_lucs", "attempt_current_lucs", "TIMEOUT_current_lucs")
    + " AS success_Rate_current_lucs, "
    + _rate_sql("Total_Failure_current_lups", "attempt_current_lups", "TIMEOUT_current_lups")
    + " AS success_Rate_current_lups"
)

ROAMING_SLOT_KPIS_SQL = (
    "WITH"
    + _EVENTS_CTE
    + f""",
k AS (SELECT plmn_operator, t - t % 900 AS slot, {_COUNTS} FROM ok GROUP BY plmn_operator, t - t % 900)
SELECT plmn_operator, make_timestamp(slot * 1000000) AS slot15,
       attempt_current_lucs, attempt_current_lups, Total_Failure_current_lucs, TIMEOUT_current_lucs,
       Total_Failure_current_lups, TIMEOUT_current_lups, {_RATES}
FROM k
"""
)

_WINDOW_KPIS = f""",
p AS (SELECT max(t) - max(t) % 900 AS s FROM ok),
w AS (
  SELECT ok.* FROM ok, p
  WHERE ok.partition_date IN (CAST(CAST(make_timestamp(p.s * 1000000) AS DATE) AS VARCHAR),
                              CAST(CAST(make_timestamp(p.s * 1000000) AS DATE) - INTERVAL 1 DAY AS DATE)::VARCHAR)
    AND ok.t > p.s - 3600 AND ok.t < p.s + 900
),
k AS (
  SELECT plmn_operator, t - t % 900 AS slot, {_COUNTS} FROM w GROUP BY plmn_operator, t - t % 900
),
kr AS (SELECT *, {_RATES} FROM k)
"""


def _flags_sql(strict: bool) -> str:
    parts = []
    for proc, a, s, ha, hs in [
        ("CS", "attempt_current_lucs", "success_Rate_current_lucs", "iu_cs_attempts", "sr_cs"),
        ("PS", "attempt_current_lups", "success_Rate_current_lups", "iu_ps_attempts", "sr_ps"),
    ]:
        depth = 3 if strict else 2
        guard = " AND ".join([f"{a} > 50"] + [f"{ha}_m{k} > 50" for k in range(1, depth + 1)])
        drop_a = " AND ".join(f"({ha}_m{k} - {a}) / NULLIF({a}, 0) > 0.1" for k in range(1, 4))
        drop_s = " AND ".join(f"({hs}_m{k} - {s}) / NULLIF({s}, 0) > 0.05" for k in range(1, 4))
        rz = " AND ".join([f"{s} = 0"] + [f"{hs}_m{k} > 0" for k in range(1, (3 if strict else 1) + 1)])
        parts.append((proc, guard, drop_a, drop_s, f"{a} = 0 AND {ha}_m1 > 0 AND {ha}_m2 > 0", rz))
    cols = []
    for proc, guard, drop_a, _, _, _ in parts:
        cols.append(f"CASE WHEN {drop_a} AND {guard} THEN 'Y' ELSE 'N' END AS isIu{proc}affected")
    for proc, guard, _, drop_s, _, _ in parts:
        cols.append(f"CASE WHEN {drop_s} AND {guard} THEN 'Y' ELSE 'N' END AS is{proc}SRaffected")
    for proc, _, _, _, zero, _ in parts:
        cols.append(f"CASE WHEN {zero} THEN 'Y' ELSE 'N' END AS isIu{proc}zero")
    for proc, _, _, _, _, rz in parts:
        cols.append(f"CASE WHEN {rz} THEN 'Y' ELSE 'N' END AS is{proc}SRzero")
    return ",\n       ".join(cols)


_HISTORY_NAMES = ", ".join(ops.HISTORY_COLUMNS)
_KPI_NAMES = ", ".join(ops.COUNT_COLUMNS + ops.RATE_COLUMNS)

ROAMING_ALERTS_SQL = (
    "WITH"
    + _EVENTS_CTE
    + _WINDOW_KPIS
    + """,
h AS (
  SELECT *,
    lag(attempt_current_lucs, 1) OVER wn AS iu_cs_attempts_m1, lag(attempt_current_lucs, 2) OVER wn AS iu_cs_attempts_m2,
    lag(attempt_current_lucs, 3) OVER wn AS iu_cs_attempts_m3, lag(attempt_current_lups, 1) OVER wn AS iu_ps_attempts_m1,
    lag(attempt_current_lups, 2) OVER wn AS iu_ps_attempts_m2, lag(attempt_current_lups, 3) OVER wn AS iu_ps_attempts_m3,
    lag(success_Rate_current_lucs, 1) OVER wn AS sr_cs_m1, lag(success_Rate_current_lucs, 2) OVER wn AS sr_cs_m2,
    lag(success_Rate_current_lucs, 3) OVER wn AS sr_cs_m3, lag(success_Rate_current_lups, 1) OVER wn AS sr_ps_m1,
    lag(success_Rate_current_lups, 2) OVER wn AS sr_ps_m2, lag(success_Rate_current_lups, 3) OVER wn AS sr_ps_m3
  FROM kr WINDOW wn AS (PARTITION BY plmn_operator ORDER BY slot)
)
SELECT plmn_operator, make_timestamp(slot * 1000000) AS slot15, """
    + _KPI_NAMES
    + ", "
    + _HISTORY_NAMES
    + ",\n       "
    + _flags_sql(False)
    + """
FROM h WHERE slot = (SELECT s FROM p)
ORDER BY plmn_operator, slot15
"""
)


def _at(k: int, c: str, zero: bool) -> str:
    e = f"max(CASE WHEN slot = (SELECT s FROM p) - {900 * k} THEN {c} END)"
    return f"coalesce({e}, 0)" if zero else e


ROAMING_ALERTS_GAP_FILLED_SQL = (
    "WITH"
    + _EVENTS_CTE
    + _WINDOW_KPIS
    + """,
g AS (
  SELECT plmn_operator, """
    + ", ".join(f"{_at(0, c, True)} AS {c}" for c in ops.COUNT_COLUMNS)
    + ", "
    + ", ".join(f"{_at(0, c, False)} AS {c}" for c in ops.RATE_COLUMNS)
    + ", "
    + ", ".join(
        f"{_at(k, 'attempt_current_lucs', True)} AS iu_cs_attempts_m{k}" for k in range(1, 4)
    )
    + ", "
    + ", ".join(f"{_at(k, 'attempt_current_lups', True)} AS iu_ps_attempts_m{k}" for k in range(1, 4))
    + ", "
    + ", ".join(f"{_at(k, 'success_Rate_current_lucs', False)} AS sr_cs_m{k}" for k in range(1, 4))
    + ", "
    + ", ".join(f"{_at(k, 'success_Rate_current_lups', False)} AS sr_ps_m{k}" for k in range(1, 4))
    + """
  FROM kr GROUP BY plmn_operator
)
SELECT plmn_operator, make_timestamp((SELECT s FROM p) * 1000000) AS slot15, """
    + _KPI_NAMES
    + ", "
    + _HISTORY_NAMES
    + ",\n       "
    + _flags_sql(True)
    + """
FROM g ORDER BY plmn_operator
"""
)

PARTNER_FAILURE_BREAKDOWN_SQL = (
    "WITH"
    + _EVENTS_CTE
    + """,
c AS (
  SELECT plmn_operator, CAST(CAST(make_timestamp(t * 1000000) AS DATE) AS VARCHAR) AS day,
         CASE roamingprocedure WHEN '2' THEN 'CS' WHEN '23' THEN 'PS' ELSE 'OTHER' END AS procedure,
         failure_reason AS reason, count(*) AS events
  FROM ok GROUP BY ALL
)
SELECT *, events / sum(events) OVER (PARTITION BY plmn_operator, day, procedure) AS share FROM c
"""
)

PARTNER_DAILY_SUMMARY_SQL = (
    "WITH"
    + _EVENTS_CTE
    + f""",
k AS (SELECT plmn_operator, t - t % 900 AS slot, {_COUNTS} FROM ok GROUP BY plmn_operator, t - t % 900),
kr AS (SELECT *, {_RATES}, CAST(CAST(make_timestamp(slot * 1000000) AS DATE) AS VARCHAR) AS day FROM k),
d AS (
  SELECT plmn_operator, day,
    sum(attempt_current_lucs) AS cs_attempts, sum(attempt_current_lups) AS ps_attempts,
    sum(Total_Failure_current_lucs) AS cs_failures, sum(Total_Failure_current_lups) AS ps_failures,
    sum(TIMEOUT_current_lucs) AS cs_timeouts, sum(TIMEOUT_current_lups) AS ps_timeouts,
    count(*) AS active_slots,
    arg_min(slot, (success_Rate_current_lucs, slot))
      FILTER (WHERE attempt_current_lucs >= 50 AND success_Rate_current_lucs IS NOT NULL) AS worst
  FROM kr GROUP BY plmn_operator, day
)
SELECT plmn_operator, day, CAST(cs_attempts AS BIGINT) AS cs_attempts, CAST(ps_attempts AS BIGINT) AS ps_attempts,
       CAST(cs_failures AS BIGINT) AS cs_failures, CAST(ps_failures AS BIGINT) AS ps_failures,
       CAST(cs_timeouts AS BIGINT) AS cs_timeouts, CAST(ps_timeouts AS BIGINT) AS ps_timeouts,
       {_rate_sql('cs_failures', 'cs_attempts', 'cs_timeouts')} AS cs_success_rate,
       {_rate_sql('ps_failures', 'ps_attempts', 'ps_timeouts')} AS ps_success_rate,
       active_slots, make_timestamp(worst * 1000000) AS worst_cs_slot
FROM d
"""
)

ROAMING_EVENTS_VALIDATE_SQL = r"""
WITH c AS (
  SELECT *,
    CASE WHEN priority IS NULL OR priority = 0 THEN 'bad_priority'
         WHEN NOT coalesce(regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}'), false)
              OR try_strptime(event_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
         WHEN CAST(CAST(try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS DATE) AS VARCHAR) <> partition_date THEN 'late'
         ELSE 'ok' END AS status
  FROM roaming_lu_events
)
SELECT partition_date, status, count(*) AS row_count,
       count(DISTINCT (partition_date, event_time, received_at, priority, country, plmn_operator, imsi, imsi_circle,
                       event_tag, event_tag_updated, roamingprocedure, failure_reason)) AS distinct_rows
FROM c GROUP BY partition_date, status
"""

# Every slot evaluated on its own look-back window, by brute force: each slot
# with events is joined to the events of its window and lags run per slot.
ROAMING_ALERTS_BACKFILL_SQL = (
    "WITH"
    + _EVENTS_CTE
    + f""",
slots AS (SELECT DISTINCT t - t % 900 AS s FROM ok),
w AS (
  SELECT slots.s, ok.* FROM slots JOIN ok
    ON ok.t > slots.s - 3600 AND ok.t < slots.s + 900
   AND ok.partition_date IN (CAST(CAST(make_timestamp(slots.s * 1000000) AS DATE) AS VARCHAR),
                             CAST(CAST(make_timestamp(slots.s * 1000000) AS DATE) - INTERVAL 1 DAY AS DATE)::VARCHAR)
),
k AS (SELECT s, plmn_operator, t - t % 900 AS slot, {_COUNTS} FROM w GROUP BY s, plmn_operator, t - t % 900),
kr AS (SELECT *, {_RATES} FROM k),
h AS (
  SELECT *,
    lag(attempt_current_lucs, 1) OVER wn AS iu_cs_attempts_m1, lag(attempt_current_lucs, 2) OVER wn AS iu_cs_attempts_m2,
    lag(attempt_current_lucs, 3) OVER wn AS iu_cs_attempts_m3, lag(attempt_current_lups, 1) OVER wn AS iu_ps_attempts_m1,
    lag(attempt_current_lups, 2) OVER wn AS iu_ps_attempts_m2, lag(attempt_current_lups, 3) OVER wn AS iu_ps_attempts_m3,
    lag(success_Rate_current_lucs, 1) OVER wn AS sr_cs_m1, lag(success_Rate_current_lucs, 2) OVER wn AS sr_cs_m2,
    lag(success_Rate_current_lucs, 3) OVER wn AS sr_cs_m3, lag(success_Rate_current_lups, 1) OVER wn AS sr_ps_m1,
    lag(success_Rate_current_lups, 2) OVER wn AS sr_ps_m2, lag(success_Rate_current_lups, 3) OVER wn AS sr_ps_m3
  FROM kr WINDOW wn AS (PARTITION BY s, plmn_operator ORDER BY slot)
)
SELECT plmn_operator, make_timestamp(slot * 1000000) AS slot15, {_KPI_NAMES}, {_HISTORY_NAMES},
       {_flags_sql(False)}
FROM h WHERE slot = s
"""
)

ROAMING_DAY_OVER_DAY_SQL = (
    "WITH"
    + _EVENTS_CTE
    + f""",
k AS (SELECT plmn_operator, t - t % 900 AS slot, {_COUNTS} FROM ok GROUP BY plmn_operator, t - t % 900),
kr AS (SELECT *, {_RATES} FROM k)
SELECT c.plmn_operator, make_timestamp(c.slot * 1000000) AS slot15, c.attempt_current_lucs, c.attempt_current_lups,
       c.success_Rate_current_lucs, c.success_Rate_current_lups,
       p.attempt_current_lucs AS attempts_lucs_day_before, p.attempt_current_lups AS attempts_lups_day_before,
       p.success_Rate_current_lucs AS sr_lucs_day_before, p.success_Rate_current_lups AS sr_lups_day_before,
       CAST(c.attempt_current_lucs AS DOUBLE) / NULLIF(p.attempt_current_lucs, 0) AS attempt_ratio_lucs,
       CAST(c.attempt_current_lups AS DOUBLE) / NULLIF(p.attempt_current_lups, 0) AS attempt_ratio_lups,
       c.success_Rate_current_lucs - p.success_Rate_current_lucs AS sr_delta_lucs,
       c.success_Rate_current_lups - p.success_Rate_current_lups AS sr_delta_lups
FROM kr c LEFT JOIN kr p ON c.plmn_operator IS NOT DISTINCT FROM p.plmn_operator AND p.slot = c.slot - 86400
"""
)
