"""Radio-session jobs: mobility (distance, hours, travel) and network scorecards."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import cells as cell_ops
from cellscope.operators import mobility, network, places, sessions
from cellscope.plans.cells import DECODED_CTE
from cellscope.plans.feeds import Feeds, latest_day
from cellscope.session import table_dir
from cellscope.sources import sinks
from cellscope.sources.tables import circle_day_sessions as select_circle_day


def session_cell_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metres from where each session ended to its serving cell in the same day's inventory snapshot."""
    f = Feeds(spark, data_dir)
    return mobility.session_cell_distance(f.radio_sessions, f.cell_inventory)


def activity_hour_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's UTC clock hours from start to end."""
    return mobility.activity_hour_spans(Feeds(spark, data_dir).radio_sessions)


def merge_active_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's sorted set of active clock hours per day."""
    return mobility.merge_active_hours(mobility.activity_hour_spans(Feeds(spark, data_dir).radio_sessions))


def hour_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's hourly activity per day as a letter string (0 = A)."""
    return mobility.hour_signatures(Feeds(spark, data_dir).hourly_sessions)


def travelling_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber-days with sessions outside the home circle, circles visited and away share."""
    f = Feeds(spark, data_dir)
    return mobility.travelling_subscribers(f.radio_sessions, f.circle_registry)


def home_vs_visited_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes per home circle and day, split into traffic at home and while travelling."""
    f = Feeds(spark, data_dir)
    return mobility.home_vs_visited_usage(f.radio_sessions, f.circle_registry)


def circle_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, subscribers, bytes and radio quality per serving circle and day."""
    return network.circle_daily_kpis(Feeds(spark, data_dir).radio_sessions)


def top_data_subscribers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The heaviest data users per serving circle and day."""
    return network.top_data_subscribers(Feeds(spark, data_dir).radio_sessions, k)


def approx_distinct_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct subscribers (HyperLogLog++) and exact sessions per circle and day."""
    return network.approx_distinct_subscribers(Feeds(spark, data_dir).radio_sessions)


def late_session_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions loaded in a later partition than their start day, per circle and partition."""
    return network.late_session_report(Feeds(spark, data_dir).radio_sessions)


def signal_quality_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per circle, environment, signal band and channel-quality band, with shares."""
    return network.signal_quality_distribution(Feeds(spark, data_dir).radio_sessions)


def cell_session_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, subscribers and bytes per serving cell and hour, labelled with the cell's band."""
    f = Feeds(spark, data_dir)
    bands = cell_ops.decode(f.cell_inventory).select("snapshot_date", "end_cell_id", "band")
    return network.cell_session_load(f.radio_sessions, bands)


def cell_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most sessions open at the same moment on each cell in each hour, to see which cells need capacity."""
    return sessions.cell_peak_load(Feeds(spark, data_dir).radio_sessions)


def session_throughput(spark: SparkSession, data_dir: str, qcis: Sequence[str] = ("QCI9",)) -> DataFrame:
    """The serving cell's downlink throughput while each radio session lasted, from the 15-minute counters."""
    f = Feeds(spark, data_dir)
    dims = cell_ops.all_circle_dimensions(f.cell_inventory, f.circle_registry, None)
    return sessions.session_throughput(f.radio_sessions, sessions.period_rates(f.cell_counters, dims, qcis))


def subscriber_places(
    spark: SparkSession, data_dir: str, radius: float = places.RADIUS_M, min_sessions: int = places.MIN_SESSIONS
) -> DataFrame:
    """The places where each subscriber keeps staying, from where their sessions end."""
    return places.subscriber_places(Feeds(spark, data_dir).radio_sessions, radius, min_sessions)


def circle_day_sessions(
    spark: SparkSession, data_dir: str, day: str | None = None, circles: Iterable[str] | None = None
) -> DataFrame:
    """The day's radio sessions of the listed circle codes (default: every registered circle).

    An unknown circle code raises ``ValueError``.
    """
    f = Feeds(spark, data_dir)
    day = day or latest_day(f.radio_sessions)
    if circles is None:
        circles = [r[0] for r in f.circle_registry.select("circle_code").collect()]
    return select_circle_day(f.radio_sessions, f.circle_registry, day, circles)


def hourly_partition_read(spark: SparkSession, data_dir: str, slug: str | None = None, day: str | None = None) -> DataFrame:
    """One circle slug and day of the hourly sessions, partition values kept as text.

    Defaults: the latest day and the slug with the most rows that day.
    """
    from cellscope.sources.tables import hourly_partition

    hourly = Feeds(spark, data_dir).hourly_sessions
    day = day or latest_day(hourly)
    if slug is None:
        row = (
            hourly.where(F.col("partition_date") == F.lit(day))
            .groupBy("circle").count().orderBy(F.col("count").desc(), F.col("circle")).first()
        )
        slug = row["circle"]
    return hourly_partition(hourly, slug, day)


def cohort_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study cohort's identifiers as a typed subscriber list."""
    from cellscope.operators.experience import cohort_ids

    return cohort_ids(Feeds(spark, data_dir).cohort)


def cell_movement_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """How subscribers move from cell to cell each day."""
    return mobility.cell_movement_flows(Feeds(spark, data_dir).radio_sessions)


def subscriber_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each subscriber travelled per day, and how often they changed cell and circle."""
    return mobility.subscriber_journeys(Feeds(spark, data_dir).radio_sessions)


def radio_sessions_clean(
    spark: SparkSession, data_dir: str, clean_table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """One row per session with copy count and usability flags.

    Writes the clean sessions partitioned by day and circle (re-running a
    day and circle replaces it) and the rows unusable for usage to a
    quarantine table. Returns the clean sessions.
    """
    s = Feeds(spark, data_dir).radio_sessions
    clean = network.deduplicate_sessions(s)
    keys = ["partition_date", "circle"]
    table = clean_table or table_dir(spark, "radio_sessions_clean", data_dir)
    covered = sinks.with_known_scope(s.select(*keys).distinct(), table)
    version, attempt = sinks.publish(clean, table, keys, scope=covered)
    written = sinks.read_written(spark, table, clean.schema, version, attempt).select(*clean.columns)
    bad = written.where(~F.col("usable_for_usage"))
    sinks.publish(bad, quarantine or table_dir(spark, "radio_sessions_quarantine", data_dir), keys, scope=covered)
    return written


# ---------------------------------------------------------------------------
# reference SQL (DuckDB)

_END_CELL = "substring(ecgi, 1, 6) || lpad(cell_id, 9, '0')"

SESSION_CELL_DISTANCE_SQL = f"""
WITH c AS (
  SELECT DISTINCT snapshot_date, {_END_CELL} AS end_cell_id,
         TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon
  FROM cell_inventory
),
j AS (
  SELECT s.session_id, s.partition_date, s.end_cell_id, radians(s.end_latitude) AS p1, radians(c.lat) AS p2,
         radians(c.lon) - radians(s.end_longitude) AS dl
  FROM radio_sessions s LEFT JOIN c ON c.snapshot_date = replace(s.partition_date, '-', '') AND c.end_cell_id = s.end_cell_id
),
h AS (SELECT *, pow(sin((p2 - p1) / 2), 2) + cos(p1) * cos(p2) * pow(sin(dl / 2), 2) AS h FROM j)
SELECT session_id, partition_date, end_cell_id,
       2 * 6372800.0 * asin(sqrt(CASE WHEN h > 1 THEN 1.0 ELSE h END)) AS distance_m
FROM h
"""

_SPANS = """
sp AS (
  SELECT session_id, imsi, partition_date,
         CAST(floor((epoch(start_time) % 86400) / 3600) AS INTEGER) AS first_hour,
         CAST(floor((epoch(end_time) % 86400) / 3600) AS INTEGER) AS last_hour
  FROM radio_sessions
),
spans AS (
  SELECT *, CASE WHEN first_hour <= last_hour THEN range(first_hour, last_hour + 1)
                 WHEN first_hour > last_hour THEN []::INTEGER[] END AS hours
  FROM sp
)
"""

ACTIVITY_HOUR_SPANS_SQL = "WITH" + _SPANS + "SELECT session_id, imsi, partition_date, first_hour, last_hour, hours FROM spans"

MERGE_ACTIVE_HOURS_SQL = (
    "WITH"
    + _SPANS
    + """
SELECT imsi, partition_date,
       coalesce(list_sort(list_distinct(flatten(list(hours) FILTER (WHERE hours IS NOT NULL)))), []::INTEGER[]) AS hours
FROM spans WHERE imsi IS NOT NULL GROUP BY imsi, partition_date
"""
)

HOUR_SIGNATURES_SQL = """
WITH h AS (SELECT imsi, partition_date, TRY_CAST(hour AS INTEGER) AS h FROM hourly_sessions WHERE imsi IS NOT NULL)
SELECT imsi, partition_date,
       CASE WHEN bool_and(h IS NOT NULL AND h BETWEEN 0 AND 25)
            THEN array_to_string(list_transform(list_sort(list(h)), lambda x: chr(65 + x)), '') END AS signature
FROM h GROUP BY imsi, partition_date
"""

_HOME = """
hs AS (
  SELECT s.*, r.circle_code AS home_circle
  FROM radio_sessions s LEFT JOIN circle_registry r ON substring(CAST(s.imsi AS VARCHAR), 1, 6) = r.mcc || r.mnc
  WHERE s.imsi IS NOT NULL
)
"""

TRAVELLING_SUBSCRIBERS_SQL = (
    "WITH"
    + _HOME
    + """,
a AS (
  SELECT imsi, partition_date, max(home_circle) AS home_circle,
         coalesce(list_sort(list_distinct(list(circle) FILTER (WHERE circle IS DISTINCT FROM home_circle))), []::VARCHAR[])
           AS visited,
         count(*) FILTER (WHERE circle IS DISTINCT FROM home_circle) AS away_sessions, count(*) AS sessions
  FROM hs GROUP BY imsi, partition_date
)
SELECT * FROM a WHERE away_sessions > 0
"""
)

HOME_VS_VISITED_USAGE_SQL = (
    "WITH"
    + _HOME
    + """
SELECT home_circle, partition_date,
       CAST(coalesce(sum(s1_u_upload_data_volume + s1_u_download_data_volume)
            FILTER (WHERE circle IS NOT DISTINCT FROM home_circle), 0) AS BIGINT) AS home_bytes,
       CAST(coalesce(sum(s1_u_upload_data_volume + s1_u_download_data_volume)
            FILTER (WHERE circle IS DISTINCT FROM home_circle), 0) AS BIGINT) AS away_bytes,
       count(DISTINCT imsi) AS subscribers,
       count(DISTINCT imsi) FILTER (WHERE circle IS DISTINCT FROM home_circle) AS travellers
FROM hs WHERE s1_u_upload_data_volume IS NOT NULL AND s1_u_download_data_volume IS NOT NULL
GROUP BY home_circle, partition_date
"""
)

CIRCLE_DAILY_KPIS_SQL = """
SELECT circle, partition_date, count(*) AS sessions, count(DISTINCT imsi) AS subscribers,
       CAST(sum(s1_u_upload_data_volume + s1_u_download_data_volume) AS BIGINT) AS volume_bytes,
       avg(rsrp) AS avg_rsrp, count(*) FILTER (WHERE rsrp < -110) / NULLIF(count(rsrp), 0) AS poor_rsrp_share,
       avg(last_cqi) AS avg_cqi
FROM radio_sessions GROUP BY circle, partition_date
"""

TOP_DATA_SUBSCRIBERS_SQL = """
WITH b AS (
  SELECT circle, partition_date, imsi, CAST(sum(s1_u_upload_data_volume + s1_u_download_data_volume) AS BIGINT) AS bytes
  FROM radio_sessions
  WHERE imsi IS NOT NULL AND s1_u_upload_data_volume IS NOT NULL AND s1_u_download_data_volume IS NOT NULL
  GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY circle, partition_date ORDER BY bytes DESC, imsi) AS INTEGER)
               AS usage_rank FROM b)
SELECT circle, partition_date, usage_rank, imsi, bytes FROM r WHERE usage_rank <= 10
"""

LATE_SESSION_REPORT_SQL = """
WITH s AS (
  SELECT circle, partition_date, CAST(epoch(start_time) AS BIGINT) AS st,
         CAST(epoch(CAST(partition_date AS DATE)) AS BIGINT) AS day0
  FROM radio_sessions
)
SELECT circle, partition_date, count(*) AS total_rows, count(*) FILTER (WHERE st < day0) AS late_rows,
       max(day0 - st) FILTER (WHERE st < day0) AS max_late_seconds
FROM s GROUP BY circle, partition_date
"""

SIGNAL_QUALITY_DISTRIBUTION_SQL = """
WITH b AS (
  SELECT circle, environment,
         CASE WHEN rsrp >= -90 THEN 'good' WHEN rsrp >= -110 THEN 'average' ELSE 'poor' END AS rsrp_band,
         CASE WHEN last_cqi <= 6 THEN 'low' WHEN last_cqi <= 9 THEN 'mid' ELSE 'high' END AS cqi_band,
         count(*) AS sessions
  FROM radio_sessions WHERE rsrp IS NOT NULL AND last_cqi IS NOT NULL GROUP BY ALL
)
SELECT *, sessions / sum(sessions) OVER (PARTITION BY circle) AS share FROM b
"""

CIRCLE_DAY_SESSIONS_SQL = """
SELECT * FROM radio_sessions
WHERE partition_date = (SELECT max(partition_date) FROM radio_sessions)
  AND circle IN (SELECT circle_code FROM circle_registry)
"""

HOURLY_PARTITION_READ_SQL = """
WITH d AS (SELECT max(partition_date) AS day FROM hourly_sessions),
c AS (SELECT circle FROM hourly_sessions WHERE partition_date = (SELECT day FROM d)
      GROUP BY circle ORDER BY count(*) DESC, circle LIMIT 1)
SELECT * FROM hourly_sessions WHERE partition_date = (SELECT day FROM d) AND circle = (SELECT circle FROM c)
"""

COHORT_LOAD_SQL = r"""
SELECT CAST(regexp_replace(imsi, '^\s+|\s+$', '', 'g') AS BIGINT) AS imsi, msisdn FROM cohort
WHERE regexp_full_match(regexp_replace(imsi, '^\s+|\s+$', '', 'g'), '[0-9]+')
"""

RADIO_SESSIONS_CLEAN_SQL = """
WITH d AS (SELECT DISTINCT * FROM radio_sessions),
c AS (SELECT session_id, count(*) AS copies FROM radio_sessions GROUP BY session_id)
SELECT d.session_id, partition_date, circle, imsi, start_time, end_time, end_cell_id, s1_u_upload_data_volume,
       s1_u_download_data_volume, end_latitude, end_longitude, last_cqi, rsrp, environment, confidence, copies,
       imsi IS NOT NULL AND s1_u_upload_data_volume IS NOT NULL AND s1_u_download_data_volume IS NOT NULL
         AS usable_for_usage,
       imsi IS NOT NULL AND s1_u_upload_data_volume IS NOT NULL AND s1_u_download_data_volume IS NOT NULL
         AND end_latitude IS NOT NULL AND end_longitude IS NOT NULL AND last_cqi IS NOT NULL AND rsrp IS NOT NULL
         AS usable_for_location,
       CAST(make_timestamp(epoch_us(start_time)) AS DATE) < CAST(partition_date AS DATE) AS late
FROM d JOIN c ON d.session_id = c.session_id
"""

CELL_SESSION_LOAD_SQL = (
    "WITH"
    + DECODED_CTE
    + """,
bb AS (
  SELECT snapshot_date, end_cell_id, CASE WHEN count(DISTINCT band) = 1 THEN max(band) END AS band
  FROM dec GROUP BY snapshot_date, end_cell_id
),
ld AS (
  SELECT partition_date, end_cell_id, CAST(floor((epoch(start_time) % 86400) / 3600) AS INTEGER) AS hour,
         count(*) AS sessions, count(DISTINCT imsi) AS subscribers,
         CAST(coalesce(sum(s1_u_upload_data_volume + s1_u_download_data_volume), 0) AS BIGINT) AS volume_bytes
  FROM radio_sessions WHERE end_cell_id IS NOT NULL GROUP BY ALL
)
SELECT l.partition_date, l.end_cell_id, l.hour, l.sessions, l.subscribers, l.volume_bytes,
       coalesce(bb.band, 'unmapped') AS band
FROM ld l LEFT JOIN bb ON bb.snapshot_date = replace(l.partition_date, '-', '') AND bb.end_cell_id = l.end_cell_id
"""
)

SUBSCRIBER_JOURNEYS_SQL = """
WITH s AS (
  SELECT DISTINCT session_id, imsi, circle, start_time, end_cell_id, strftime(start_time, '%Y-%m-%d') AS day,
         CASE WHEN end_latitude BETWEEN -90 AND 90 AND end_longitude BETWEEN -180 AND 180 AND NOT (end_latitude = 0 AND end_longitude = 0)
              THEN {'lat': radians(end_latitude), 'lon': radians(end_longitude)} END AS p
  FROM radio_sessions WHERE imsi IS NOT NULL
),
w AS (
  SELECT *, lag(circle) OVER o AS c0 FROM s WINDOW o AS (PARTITION BY imsi, day ORDER BY start_time, session_id)
),
cells AS (
  SELECT imsi, day, count(*) FILTER (WHERE end_cell_id <> e0) AS n FROM (
    SELECT *, lag(end_cell_id) OVER (PARTITION BY imsi, day ORDER BY start_time, session_id) AS e0 FROM s WHERE end_cell_id IS NOT NULL)
  GROUP BY ALL
),
way AS (
  SELECT imsi, day, sum(2 * 6372800.0 * asin(sqrt(least(1.0, pow(sin((p.lat - q.lat) / 2), 2) + cos(p.lat) * cos(q.lat) * pow(sin((p.lon - q.lon) / 2), 2))))) AS m
  FROM (SELECT *, lag(p) OVER (PARTITION BY imsi, day ORDER BY start_time, session_id) AS q FROM s WHERE p IS NOT NULL) WHERE q IS NOT NULL
  GROUP BY ALL
)
SELECT imsi, day, count(*) AS sessions, arg_min(circle, (start_time, session_id)) AS first_circle, arg_max(circle, (start_time, session_id)) AS last_circle,
       count(*) FILTER (WHERE circle <> c0) AS circle_changes, coalesce(any_value(cells.n), 0) AS cell_changes, coalesce(any_value(way.m), 0.0) AS distance_m
FROM w LEFT JOIN cells USING (imsi, day) LEFT JOIN way USING (imsi, day) GROUP BY imsi, day
"""

CELL_PEAK_LOAD_SQL = """
WITH s AS (SELECT DISTINCT session_id, end_cell_id, start_time AS a, end_time AS b FROM radio_sessions WHERE end_cell_id IS NOT NULL AND end_time > start_time),
h AS (SELECT *, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour_start FROM s),
p AS (SELECT end_cell_id, hour_start, greatest(a, hour_start) AS a, least(b, hour_start + INTERVAL 1 HOUR) AS b FROM h),
moments AS (SELECT DISTINCT end_cell_id, hour_start, a AS moment FROM p),
counted AS (
  SELECT m.end_cell_id, m.hour_start, m.moment, count(*) AS n
  FROM moments m JOIN p ON m.end_cell_id = p.end_cell_id AND m.hour_start = p.hour_start AND p.a <= m.moment AND m.moment < p.b GROUP BY ALL
),
peaks AS (SELECT DISTINCT ON (end_cell_id, hour_start) * FROM counted ORDER BY end_cell_id, hour_start, n DESC, moment)
SELECT end_cell_id, hour_start, k.n AS peak_sessions, k.moment AS peak_at, o.us / 1e6 AS open_s
FROM peaks k JOIN (SELECT end_cell_id, hour_start, sum(epoch_us(b) - epoch_us(a)) AS us FROM p GROUP BY ALL) o USING (end_cell_id, hour_start)
"""

SESSION_THROUGHPUT_SQL = (
    "WITH"
    + DECODED_CTE
    + """,
cells AS (
  SELECT DISTINCT substr(d.snapshot_date, 1, 4) || '-' || substr(d.snapshot_date, 5, 2) || '-' || substr(d.snapshot_date, 7, 2) AS partition_date,
         d.ne_name, d.cnum, d.end_cell_id
  FROM dec d JOIN circle_registry r ON substring(d.ecgi, 4, 3) = r.mnc WHERE d.end_cell_id IS NOT NULL
),
rates AS (
  SELECT end_cell_id, epoch(CAST(event_time AS TIMESTAMP)) AS t, sum(ipthruthpvodlbyte_kbytes) / nullif(sum(ipthruthpdltime_ms), 0) * 8000 AS kbps
  FROM cell_counters JOIN cells USING (partition_date, ne_name, cnum)
  WHERE qci = 'QCI9' AND regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') GROUP BY ALL HAVING kbps > 0
),
s AS (SELECT DISTINCT ON (session_id) session_id, imsi, end_cell_id, epoch(start_time) AS a, epoch(end_time) AS b FROM radio_sessions),
shared AS (
  SELECT session_id, kbps, least(b, t + 900) - greatest(a, t) AS sec FROM s JOIN rates USING (end_cell_id) WHERE a < t + 900 AND t < b AND a < b
)
SELECT s.session_id, s.imsi, s.end_cell_id, coalesce(sum(sec), 0.0) AS covered_s, sum(kbps * sec) / sum(sec) AS throughput_kbps,
       coalesce(sum(sec) FILTER (kbps < 1024), 0.0) AS slow_s
FROM s LEFT JOIN shared USING (session_id) GROUP BY ALL
"""
)
