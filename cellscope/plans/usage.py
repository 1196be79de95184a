"""IoT usage jobs: daily device usage, the circle report, and usage analyses.

Each job reads a folder of feeds and returns its result. Jobs that keep a
table write it below the session's shared folder (``spark.checkpoint.dir``)
unless a location is given.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import usage as ops
from cellscope.plans.feeds import Feeds, latest_day
from cellscope.session import shared_dir, table_dir
from cellscope.sources import schemas, sinks


def iot_daily_usage(
    spark: SparkSession,
    data_dir: str,
    day: str | None = None,
    circles: Iterable[str] | None = None,
    usage_table: str | None = None,
) -> DataFrame:
    """Daily bytes per registered device and circle, appended to the usage table.

    The usage table is ORC partitioned by day and circle with one file per
    partition; re-running a day appends again (see ``iot_usage_upsert`` for
    replace-on-rerun).
    """
    f = Feeds(spark, data_dir)
    sessions = f.radio_sessions
    day = day or latest_day(sessions)
    table = usage_table or table_dir(spark, "device_usage", data_dir)
    shared_dir(spark)
    usage = ops.device_usage(sessions, f.iot_registry, f.circle_registry, day, circles).checkpoint()  # written and returned
    sinks.append_partitioned(usage, table, ["day", "circle_lsr"], fmt="orc", files=1)
    return usage


IOT_DAILY_USAGE_SQL = r"""
WITH p AS (SELECT max(partition_date) AS day FROM radio_sessions),
reg AS (
  SELECT TRY_CAST(regexp_replace("IMSI", '^\s+|\s+$', '', 'g') AS BIGINT) AS imsi
  FROM iot_registry
  WHERE regexp_full_match(regexp_replace("IMSI", '^\s+|\s+$', '', 'g'), '[0-9]+')
),
s AS (
  SELECT r.imsi, r.circle, r.s1_u_upload_data_volume + r.s1_u_download_data_volume AS b
  FROM radio_sessions r, p
  WHERE r.partition_date = p.day AND r.circle IN (SELECT circle_code FROM circle_registry)
    AND r.imsi IS NOT NULL AND r.s1_u_upload_data_volume IS NOT NULL
    AND r.s1_u_download_data_volume IS NOT NULL
)
SELECT s.imsi, CAST(sum(s.b) AS BIGINT) AS total_usage_bytes, s.circle AS circle_lsr,
       (SELECT day FROM p) AS day
FROM s JOIN reg ON s.imsi = reg.imsi
GROUP BY s.imsi, s.circle
"""

# Every day of usage, all circles: the input of the usage analyses.
ALL_DAYS_USAGE_CTE = r"""
reg AS (
  SELECT TRY_CAST(regexp_replace("IMSI", '^\s+|\s+$', '', 'g') AS BIGINT) AS imsi
  FROM iot_registry
  WHERE regexp_full_match(regexp_replace("IMSI", '^\s+|\s+$', '', 'g'), '[0-9]+')
),
u AS (
  SELECT r.imsi, CAST(sum(r.s1_u_upload_data_volume + r.s1_u_download_data_volume) AS BIGINT) AS total_usage_bytes,
         r.circle AS circle_lsr, r.partition_date AS day
  FROM radio_sessions r JOIN reg ON r.imsi = reg.imsi
  WHERE r.circle IN (SELECT circle_code FROM circle_registry)
    AND r.s1_u_upload_data_volume IS NOT NULL AND r.s1_u_download_data_volume IS NOT NULL
  GROUP BY r.imsi, r.circle, r.partition_date
)
"""


def all_days_usage(spark: SparkSession, data_dir: str, dedupe: bool = False) -> DataFrame:
    """Device usage of every day and circle (one run per day), without writing."""
    f = Feeds(spark, data_dir)
    return ops.device_usage(f.radio_sessions, f.iot_registry, f.circle_registry, None, None, dedupe=dedupe)


def iot_circle_report(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Devices, GiB and MiB usage histogram per circle for one day."""
    f = Feeds(spark, data_dir)
    day = day or latest_day(f.radio_sessions)
    usage = ops.device_usage(f.radio_sessions, f.iot_registry, f.circle_registry, day)
    return ops.circle_report(usage, day)


IOT_CIRCLE_REPORT_SQL = (
    "WITH p AS (SELECT max(partition_date) AS day FROM radio_sessions),"
    + ALL_DAYS_USAGE_CTE
    + r"""
SELECT circle_lsr, count(DISTINCT imsi) AS cnt_imsi,
       sum(total_usage_bytes) / 1073741824.0 AS consumption_volume_gb,
       count_if(total_usage_bytes / 1048576.0 > 0 AND total_usage_bytes / 1048576.0 <= 1) AS "range_0-1",
       count_if(total_usage_bytes / 1048576.0 > 1 AND total_usage_bytes / 1048576.0 <= 2) AS "range_1-2",
       count_if(total_usage_bytes / 1048576.0 > 2 AND total_usage_bytes / 1048576.0 <= 3) AS "range_2-3",
       count_if(total_usage_bytes / 1048576.0 > 3 AND total_usage_bytes / 1048576.0 <= 4) AS "range_3-4",
       count_if(total_usage_bytes / 1048576.0 > 4 AND total_usage_bytes / 1048576.0 <= 5) AS "range_4-5",
       count_if(total_usage_bytes / 1048576.0 > 5) AS range_more_than_5_mb
FROM u WHERE day = (SELECT day FROM p)
GROUP BY circle_lsr ORDER BY circle_lsr
"""
)


def usage_floor_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-MiB usage bucket of each registered device per circle and day."""
    return ops.floor_buckets(all_days_usage(spark, data_dir))


USAGE_FLOOR_BUCKETS_SQL = (
    "WITH"
    + ALL_DAYS_USAGE_CTE
    + """
SELECT imsi, circle_lsr, day, total_usage_bytes / 1048576.0 AS total_usage_bytes_mb,
       CAST(floor(total_usage_bytes / 1048576.0) AS BIGINT) AS flag_mb
FROM u
"""
)


def iot_usage_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least and greatest daily device usage per circle and day."""
    return ops.usage_extremes(all_days_usage(spark, data_dir))


IOT_USAGE_EXTREMES_SQL = (
    "WITH"
    + ALL_DAYS_USAGE_CTE
    + """
SELECT circle_lsr, day, min(total_usage_bytes) AS total_usage_bytes_min,
       max(total_usage_bytes) AS total_usage_bytes_max, count(*) AS devices
FROM u GROUP BY circle_lsr, day
"""
)


def iot_usage_dedup_registry(
    spark: SparkSession, data_dir: str, day: str | None = None, circles: Iterable[str] | None = None
) -> DataFrame:
    """Daily device usage where each registered device counts once however often it is listed."""
    f = Feeds(spark, data_dir)
    day = day or latest_day(f.radio_sessions)
    return ops.device_usage(f.radio_sessions, f.iot_registry, f.circle_registry, day, circles, dedupe=True)


IOT_USAGE_DEDUP_REGISTRY_SQL = r"""
WITH p AS (SELECT max(partition_date) AS day FROM radio_sessions),
reg AS (
  SELECT DISTINCT TRY_CAST(regexp_replace("IMSI", '^\s+|\s+$', '', 'g') AS BIGINT) AS imsi
  FROM iot_registry
  WHERE regexp_full_match(regexp_replace("IMSI", '^\s+|\s+$', '', 'g'), '[0-9]+')
)
SELECT r.imsi, CAST(sum(r.s1_u_upload_data_volume + r.s1_u_download_data_volume) AS BIGINT) AS total_usage_bytes,
       r.circle AS circle_lsr, (SELECT day FROM p) AS day
FROM radio_sessions r JOIN reg ON r.imsi = reg.imsi
WHERE r.partition_date = (SELECT day FROM p) AND r.circle IN (SELECT circle_code FROM circle_registry)
  AND r.s1_u_upload_data_volume IS NOT NULL AND r.s1_u_download_data_volume IS NOT NULL
GROUP BY r.imsi, r.circle
"""


def registry_load(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Valid registered devices; rows with an invalid IMSI go to a quarantine table."""
    f = Feeds(spark, data_dir)
    devices, rejected = ops.registry_load(f.iot_registry)
    # The quarantine is replaced as a whole by each load (a new version; nothing is deleted).
    sinks.publish(rejected, quarantine or table_dir(spark, "registry_quarantine", data_dir), [])
    return devices


def registry_load_csv(spark: SparkSession, csv_path: str, quarantine: str) -> DataFrame:
    """As :func:`registry_load`, reading the delivered CSV file (header, all text)."""
    from cellscope.sources.tables import read_csv_text

    devices, rejected = ops.registry_load(read_csv_text(spark, csv_path, schemas.IOT_REGISTRY))
    sinks.publish(rejected, quarantine, [])
    return devices


REGISTRY_LOAD_SQL = r"""
WITH r AS (
  SELECT regexp_replace("IMSI", '^\s+|\s+$', '', 'g') AS v, device_category FROM iot_registry
)
SELECT CAST(v AS BIGINT) AS imsi, count(*) AS registry_rows,
       coalesce(list_sort(list_distinct(list(device_category) FILTER (WHERE device_category IS NOT NULL))),
                []::VARCHAR[]) AS categories
FROM r WHERE regexp_full_match(v, '[0-9]{15}')
GROUP BY v
"""


def iot_device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registered device: active days, circles, total bytes over all days, and whether seen."""
    f = Feeds(spark, data_dir)
    devices, _ = ops.registry_load(f.iot_registry)
    return ops.device_activity(devices, f.radio_sessions, f.circle_registry)


IOT_DEVICE_ACTIVITY_SQL = r"""
WITH d AS (
  SELECT DISTINCT CAST(regexp_replace("IMSI", '^\s+|\s+$', '', 'g') AS BIGINT) AS imsi FROM iot_registry
  WHERE regexp_full_match(regexp_replace("IMSI", '^\s+|\s+$', '', 'g'), '[0-9]{15}')
),
s AS (
  SELECT imsi, circle, partition_date, s1_u_upload_data_volume + s1_u_download_data_volume AS b
  FROM radio_sessions
  WHERE imsi IS NOT NULL AND s1_u_upload_data_volume IS NOT NULL AND s1_u_download_data_volume IS NOT NULL
    AND circle IN (SELECT circle_code FROM circle_registry)
),
a AS (
  SELECT imsi, count(DISTINCT partition_date) AS active_days, list_sort(list_distinct(list(circle))) AS circles,
         CAST(sum(b) AS BIGINT) AS total_bytes
  FROM s GROUP BY imsi
)
SELECT d.imsi, coalesce(a.active_days, 0) AS active_days, coalesce(a.circles, []::VARCHAR[]) AS circles,
       coalesce(a.total_bytes, 0) AS total_bytes, coalesce(a.active_days, 0) > 0 AS seen
FROM d LEFT JOIN a ON d.imsi = a.imsi
"""


def approx_usage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of device usage per circle and day."""
    return ops.usage_quantiles(all_days_usage(spark, data_dir))


def iot_usage_upsert(
    spark: SparkSession,
    data_dir: str,
    days: Iterable[str] | None = None,
    circles: Iterable[str] | None = None,
    usage_table: str | None = None,
) -> DataFrame:
    """Merge daily usage into one table keyed by (imsi, circle, day); re-runs replace, not double.

    Each run writes a new version covering its (day, circle) pairs; the
    current table holds, per (day, circle), the rows of the latest run that
    covered it, so keys a re-run no longer produces disappear. Defaults: every
    day present and every registered circle. Returns the current table.
    """
    f = Feeds(spark, data_dir)
    days, circles = (None if x is None else list(x) for x in (days, circles))
    table = usage_table or table_dir(spark, "device_usage_merged", data_dir)
    sessions = f.radio_sessions
    if days is not None:
        sessions = sessions.where(F.col("partition_date").isin(list(days)))
    usage = ops.device_usage(sessions, f.iot_registry, f.circle_registry, None, circles)
    # The scope of this run: its days and circles, both short lists (days of a
    # backfill, the fixed circle registry), so they are listed on the driver.
    codes = [r[0] for r in f.circle_registry.select("circle_code").collect()]
    if circles is not None:
        codes = [c for c in codes if c in set(circles)]
    run_days = list(days) if days is not None else [
        r[0] for r in sessions.select("partition_date").distinct().collect()
    ]
    scope = spark.createDataFrame([(d, c) for d in run_days for c in codes], "day string, circle_lsr string")
    sinks.write_version(usage, table, sinks.new_version(), scope, ["day", "circle_lsr"],
                        partition_by=["day", "circle_lsr"])
    return sinks.read_current(spark, table, schemas.DEVICE_USAGE, ["day", "circle_lsr"])


IOT_USAGE_UPSERT_SQL = "WITH" + ALL_DAYS_USAGE_CTE + "SELECT imsi, total_usage_bytes, circle_lsr, day FROM u"


def iot_usage_day_pivot(spark: SparkSession, data_dir: str, days: Iterable[str] | None = None) -> DataFrame:
    """The circle report in columns per day: devices and GiB for each listed day (default: every day)."""
    f = Feeds(spark, data_dir)
    days = None if days is None else list(days)
    if days is None:
        # The list of load days is short (one per day); it fixes the pivot columns.
        days = sorted(r[0] for r in f.radio_sessions.select("partition_date").distinct().collect())
    usage = ops.device_usage(f.radio_sessions, f.iot_registry, f.circle_registry, None)
    return ops.usage_day_pivot(usage.where(F.col("day").isin(list(days))), list(days))

IOT_USAGE_DAY_PIVOT_SQL = (
    "WITH"
    + ALL_DAYS_USAGE_CTE
    + """
SELECT * FROM (
  PIVOT u ON day USING count(DISTINCT imsi) AS cnt_imsi, sum(total_usage_bytes) / 1073741824.0 AS consumption_volume_gb
  GROUP BY circle_lsr
)
"""
)
