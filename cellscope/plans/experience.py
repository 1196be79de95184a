"""Subscriber experience jobs: cohort extracts, experience summary, most-used cells, cell reports.

Defaults: the latest hourly load day, and the circle where the study cohort
has the most hourly rows that day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import cells as cell_ops
from cellscope.operators import experience as ops
from cellscope.plans.cells import DECODED_CTE, HOURLY_CTE
from cellscope.plans.feeds import Feeds, circle_slug, cohort_circle, latest_day
from cellscope.session import shared_dir, table_dir
from cellscope.sources import sinks


def _params(f: Feeds, circle: str | None, day: str | None) -> tuple[str, str, str]:
    """(circle code, slug, day) with defaults filled in."""
    day = day or latest_day(f.hourly_sessions)
    if circle is None:
        circle, slug = cohort_circle(f.hourly_sessions, f.cohort, f.circle_registry, day)
    else:
        slug = circle_slug(f.circle_registry, circle)
    return circle, slug, day


def cohort_sessions(
    spark: SparkSession, data_dir: str, circle: str | None = None, day: str | None = None, extract_dir: str | None = None
) -> DataFrame:
    """The cohort's hourly sessions of one circle and day, unpacked and tagged; appended as an extract."""
    f = Feeds(spark, data_dir)
    _, slug, day = _params(f, circle, day)
    shared_dir(spark)
    out = ops.cohort_sessions(f.hourly_sessions, f.cohort, slug, day).checkpoint()  # written and returned
    out.write.mode("append").parquet(extract_dir or table_dir(spark, "cohort_sessions_extract", data_dir))
    return out


def cohort_hour_slice(
    spark: SparkSession, data_dir: str, circle: str | None = None, day: str | None = None, hour: str | None = None
) -> DataFrame:
    """The cohort's unpacked sessions of one hour (default: the hour with most cohort rows, ties to the earliest)."""
    f = Feeds(spark, data_dir)
    _, slug, day = _params(f, circle, day)
    sessions = ops.cohort_sessions(f.hourly_sessions, f.cohort, slug, day)
    if hour is None:
        row = sessions.groupBy("hour").count().orderBy(F.col("count").desc(), F.col("hour")).first()
        hour = row["hour"] if row is not None else "00"
    return sessions.where(F.col("hour") == F.lit(hour))


def _summary(f: Feeds, circle: str, slug: str, day: str) -> DataFrame:
    sessions = ops.cohort_sessions(f.hourly_sessions, f.cohort, slug, day)
    tp = cell_ops.cell_throughput(f.cell_counters, f.cell_inventory, f.circle_registry, circle, day)
    return ops.experience_summary(sessions, tp, slug)


def experience_summary(spark: SparkSession, data_dir: str, circle: str | None = None, day: str | None = None) -> DataFrame:
    """Data, coverage and voice seconds, bad seconds and bad hours per cohort subscriber and day."""
    f = Feeds(spark, data_dir)
    return _summary(f, *_params(f, circle, day))


def bad_experience_pct(spark: SparkSession, data_dir: str, circle: str | None = None, day: str | None = None) -> DataFrame:
    """Bad data, coverage and voice seconds as percentages per cohort subscriber and environment."""
    f = Feeds(spark, data_dir)
    return ops.bad_experience_pct(_summary(f, *_params(f, circle, day)))


def most_used_cells(spark: SparkSession, data_dir: str, circle: str | None = None, day: str | None = None) -> DataFrame:
    """Each cohort subscriber's most-used cell per environment, labelled from the inventory."""
    f = Feeds(spark, data_dir)
    circle, slug, day = _params(f, circle, day)
    sessions = ops.cohort_sessions(f.hourly_sessions, f.cohort, slug, day)
    dim = cell_ops.cell_dimension(f.cell_inventory, f.circle_registry, circle, day)
    return ops.most_used_cells(sessions, dim).select(*ops.MOST_USED_COLUMNS)


def subscriber_cell_hours(spark: SparkSession, data_dir: str, circle: str | None = None, day: str | None = None) -> DataFrame:
    """Per subscriber, cell, hour and environment sums for a whole circle and day."""
    f = Feeds(spark, data_dir)
    _, slug, day = _params(f, circle, day)
    s = f.hourly_sessions.where(
        (F.col("circle") == F.lit(slug)) & (F.col("partition_date") == F.lit(day)) & F.col("imsi").isNotNull()
    )
    return ops.cell_hours(s)


def duration_cohort(
    spark: SparkSession, data_dir: str, circle: str | None = None, day: str | None = None,
    lo: int = 3600, hi: int = 7200, n: int = 101,
) -> DataFrame:
    """Subscribers with one to two hours of connected time in a circle and day (lowest IMSIs first)."""
    f = Feeds(spark, data_dir)
    _, slug, day = _params(f, circle, day)
    return ops.duration_cohort(f.hourly_sessions, slug, day, lo, hi, n)


def top_cells_per_subscriber(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Each subscriber's most-used cells per day by connected time, across environments."""
    return ops.top_cells(Feeds(spark, data_dir).hourly_sessions, k)


def voice_quality_by_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voice and bad-voice seconds, bad-voice share and subscribers per cell and day."""
    return ops.voice_quality_by_cell(Feeds(spark, data_dir).hourly_sessions)


def poor_coverage_cells(spark: SparkSession, data_dir: str, min_coverage_sec: int = 600) -> DataFrame:
    """Cells ranked by their share of connected time at poor signal, per circle and day."""
    return ops.poor_coverage_cells(Feeds(spark, data_dir).hourly_sessions, min_coverage_sec)


def dominant_environment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """How subscribers of each circle and day split by their dominant environment."""
    return ops.dominant_environment_share(Feeds(spark, data_dir).hourly_sessions)


# ---------------------------------------------------------------------------
# every subscriber of every circle and day


def _network_sessions(f: Feeds) -> DataFrame:
    """Hourly rows of registered circles with a subscriber, unpacked."""
    slugs = F.broadcast(f.circle_registry.select(F.col("circle_slug").alias("circle")))
    s = f.hourly_sessions.where(F.col("imsi").isNotNull()).join(slugs, "circle", "left_semi")
    return ops.unpack(s)


def _network_throughput(f: Feeds) -> DataFrame:
    tp = cell_ops.all_circle_throughput(f.cell_counters, f.cell_inventory, f.circle_registry, None)
    return tp.withColumnRenamed("circle_slug", "circle")


def network_experience_summary(spark: SparkSession, data_dir: str, summary_table: str | None = None) -> DataFrame:
    """The experience summary of every subscriber, circle and day, written partitioned by circle and day.

    One pass for all circles and days: rows are keyed by circle, and the
    throughput of each circle and day joins on the circle too.
    """
    f = Feeds(spark, data_dir)
    keys = ("circle", "partition_date", "hour", "end_cell_id")
    rollup = ops.cell_hours(_network_sessions(f), extra=("circle",))
    flagged = ops.flag_throughput(rollup, _network_throughput(f), keys=keys)
    out = ops.summary(flagged, group=("circle", "partition_date", "imsi")).select(*ops.summary_columns())
    table = summary_table or table_dir(spark, "network_experience_summary", data_dir)
    covered = sinks.with_known_scope(f.hourly_sessions.select("circle", "partition_date").distinct(), table)
    version, attempt = sinks.publish(out, table, ["circle", "partition_date"], scope=covered)
    # Return what was written rather than computing the summary a second time.
    return sinks.read_written(spark, table, out.schema, version, attempt).select(*ops.summary_columns())


def network_bad_experience_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad data, coverage and voice shares of every subscriber, circle and day (not written)."""
    f = Feeds(spark, data_dir)
    keys = ("circle", "partition_date", "hour", "end_cell_id")
    rollup = ops.cell_hours(_network_sessions(f), extra=("circle",))
    flagged = ops.flag_throughput(rollup, _network_throughput(f), keys=keys)
    summary = ops.summary(flagged, group=("circle", "partition_date", "imsi"))
    return ops.bad_experience_pct(summary, extra=("circle",))


def in_out_experience_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bad data, coverage and voice shares of the cohort in every circle and day, by in and out tag."""
    f = Feeds(spark, data_dir)
    sessions = _network_sessions(f).join(ops.cohort_ids(f.cohort).select("imsi"), "imsi")
    return ops.tagged_experience_pct(sessions, _network_throughput(f))


def cell_experience_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells ranked by how many subscribers had slow data, poor signal or bad voice on them, per circle and day."""
    f = Feeds(spark, data_dir)
    return ops.cell_impact(_network_sessions(f), _network_throughput(f))


def network_most_used_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most-used cell per environment for every subscriber of every circle and day."""
    f = Feeds(spark, data_dir)
    dims = cell_ops.all_circle_dimensions(f.cell_inventory, f.circle_registry, None).withColumnRenamed(
        "circle_slug", "circle"
    )
    out = ops.most_used_cells(
        _network_sessions(f), dims, group_extra=("circle",), dim_keys=("circle", "partition_date", "end_cell_id")
    )
    return out.select(*ops.MOST_USED_COLUMNS, "circle")


# ---------------------------------------------------------------------------
# reference SQL (DuckDB)

_COHORT_PARAMS = r"""
pday AS (SELECT max(partition_date) AS day FROM hourly_sessions),
coh AS (
  SELECT TRY_CAST(regexp_replace(imsi, '^\s+|\s+$', '', 'g') AS BIGINT) AS imsi FROM cohort
  WHERE regexp_full_match(regexp_replace(imsi, '^\s+|\s+$', '', 'g'), '[0-9]+')
),
pc AS (
  SELECT r.circle_code, r.circle_slug, r.mcc, r.mnc
  FROM hourly_sessions h JOIN circle_registry r ON h.circle = r.circle_slug
  WHERE h.partition_date = (SELECT day FROM pday) AND h.imsi IN (SELECT imsi FROM coh)
  GROUP BY ALL ORDER BY count(*) DESC, r.circle_code LIMIT 1
),
cs AS (
  SELECT h.*, string_split(h.misc, ';')[2] AS misc2, string_split(h.misc1, ';') AS misc1_split,
         CASE WHEN h.environment IN ('indoor', 'outdoor stationary') THEN 'in' ELSE 'out' END AS env_tag
  FROM hourly_sessions h JOIN coh c ON h.imsi = c.imsi
  WHERE h.circle = (SELECT circle_slug FROM pc) AND h.partition_date = (SELECT day FROM pday)
)
"""

COHORT_SESSIONS_SQL = "WITH" + _COHORT_PARAMS + "SELECT * FROM cs"

COHORT_HOUR_SLICE_SQL = (
    "WITH"
    + _COHORT_PARAMS
    + """,
ph AS (SELECT hour FROM cs GROUP BY hour ORDER BY count(*) DESC, hour LIMIT 1)
SELECT * FROM cs WHERE hour = (SELECT hour FROM ph)
"""
)

_ENV_CASE = (
    "CASE environment WHEN 'indoor' THEN 'IND' WHEN 'outdoor stationary' THEN 'ODS' WHEN 'mobile' THEN 'MOB' END"
)


def _rollup_sql(source: str, extra: str = "") -> str:
    return f"""
SELECT {extra}imsi, end_cell_id, partition_date, hour, {_ENV_CASE} AS env,
       CAST(coalesce(sum(tot_duration), 0) AS BIGINT) AS total_rrc_duration,
       CAST(coalesce(sum(rsrp_data_good_duration + rsrp_data_average_duration + rsrp_data_poor_duration), 0) AS BIGINT)
         AS total_rrc_duration_rsrp,
       CAST(coalesce(sum(rsrp_data_poor_duration), 0) AS BIGINT) AS bad_rsrp_rrc_duration_rsrp,
       CAST(coalesce(sum(cnt_sessions), 0) AS BIGINT) AS total_session,
       CAST(coalesce(sum(voice_duration), 0) AS BIGINT) AS voice_duration,
       coalesce(sum(TRY_CAST(string_split(misc1, ';')[5] AS DOUBLE)), 0.0) AS voice_any_condition_duration
FROM {source} WHERE environment IN ('indoor', 'outdoor stationary', 'mobile')
GROUP BY ALL
"""


# Throughput of the parameter circle and day (cell_throughput).
_CT = """,
dim AS (
  SELECT *, latitude AS cell_lat, longitude AS cell_long FROM dec
  WHERE snapshot_date = replace((SELECT day FROM pday), '-', '') AND substring(ecgi, 4, 3) = (SELECT mnc FROM pc)
),
ct AS (
  SELECT t.partition_date, t.hour, d.end_cell_id, t.ipthruavg_kbps
  FROM tpp t JOIN dim d ON t.ne_name = d.ne_name AND t.cnum = d.cnum
  WHERE starts_with(d.end_cell_id, (SELECT mcc || mnc FROM pc))
)
"""


def _pivot_sql(group: str) -> str:
    cols = []
    for env in ops.ENV_ORDER:
        flt = f"env = '{env}'"
        for name, src, flag in ops.SUMMARY_MEASURES:
            cond = flt if flag is None else f"{flt} AND {'f1' if flag == 'low_1m' else 'f2'}"
            if src == "voice_any_condition_duration":
                cols.append(f"coalesce(sum({src}) FILTER (WHERE {cond}), 0.0) AS {env}_{name}")
            else:
                cols.append(f"CAST(coalesce(sum({src}) FILTER (WHERE {cond}), 0) AS BIGINT) AS {env}_{name}")
        for name, cond in [
            ("bad_hsi_1M_hours", "f1"),
            ("bad_hsi_2M_hours", "f2"),
            ("bad_coverage_hours", "bad_rsrp_rrc_duration_rsrp > 0"),
            ("bad_voice_hours", "voice_any_condition_duration > 0"),
        ]:
            cols.append(
                f"coalesce(list_sort(list_distinct(list(hour) FILTER (WHERE {flt} AND {cond}))), []::VARCHAR[])"
                f" AS {env}_{name}"
            )
    return f"SELECT {group}, " + ",\n  ".join(cols) + f" FROM fl GROUP BY {group}"


_DOMINANT = """CASE WHEN IND_hsi_sec > ODS_hsi_sec AND IND_hsi_sec > MOB_hsi_sec THEN 'IND'
            WHEN ODS_hsi_sec > IND_hsi_sec AND ODS_hsi_sec > MOB_hsi_sec THEN 'ODS'
            WHEN MOB_hsi_sec > IND_hsi_sec AND MOB_hsi_sec > ODS_hsi_sec THEN 'MOB' END"""

_SUMMARY_COLS = ", ".join(ops.summary_columns())

_EXPERIENCE_WITH = (
    "WITH"
    + DECODED_CTE
    + ","
    + HOURLY_CTE.format(where="AND partition_date = (SELECT max(partition_date) FROM hourly_sessions)")
    + ","
    + _COHORT_PARAMS
    + _CT
    + f""",
r AS ({_rollup_sql('cs')}),
fl AS (
  SELECT r.*, coalesce(ct.ipthruavg_kbps < 1024, false) AS f1, coalesce(ct.ipthruavg_kbps < 2024, false) AS f2
  FROM r LEFT JOIN ct ON r.partition_date = ct.partition_date AND r.hour = ct.hour AND r.end_cell_id = ct.end_cell_id
),
s AS ({_pivot_sql('partition_date, imsi')}),
summ AS (SELECT *, {_DOMINANT} AS dominant_env, (SELECT circle_slug FROM pc) AS circle FROM s)
"""
)

EXPERIENCE_SUMMARY_SQL = _EXPERIENCE_WITH + f"SELECT {_SUMMARY_COLS} FROM summ"


def _pct(num: str, den: str) -> str:
    x = f"CAST({num} AS DOUBLE) * 100 / NULLIF({den}, 0)"
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE)"


BAD_EXPERIENCE_PCT_SQL = (
    _EXPERIENCE_WITH
    + "SELECT partition_date, imsi, "
    + ", ".join(
        f"{_pct(f'{e}_{num}', f'{e}_{den}')} AS {e}_{name}"
        for e in ops.ENV_ORDER
        for name, num, den in [
            ("bad_hsi_1M_pct", "bad_hsi_1M_sec", "hsi_sec"),
            ("bad_hsi_2M_pct", "bad_hsi_2M_sec", "hsi_sec"),
            ("bad_cv_pct", "bad_coverage_sec", "coverage_sec"),
            ("bad_voice_pct", "bad_voice_sec", "voice_sec"),
        ]
    )
    + " FROM summ"
)


def _most_used_sql(source: str, dim: str, extra: str, dim_join: str) -> str:
    cols = []
    for env in ops.ENV_ORDER:
        cols.append(
            f"coalesce(list_sort(list_distinct(list(ne_name || '-' || cnum || '[' || band || ']') "
            f"FILTER (WHERE env = '{env}'))), []::VARCHAR[]) AS {env}_ne_name_cnum_band"
        )
        cols.append(
            f"coalesce(list_sort(list_distinct(list(jc_sapid) FILTER (WHERE env = '{env}'))), []::VARCHAR[])"
            f" AS {env}_jc_sapid"
        )
    return f"""
dw AS (
  SELECT {extra}imsi, end_cell_id, partition_date, {_ENV_CASE} AS env, sum(tot_duration) AS dwell
  FROM {source} WHERE environment IN ('indoor', 'outdoor stationary', 'mobile') GROUP BY ALL
),
win AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY {extra}imsi, partition_date, env
                                 ORDER BY dwell DESC NULLS LAST, end_cell_id ASC NULLS LAST) AS rn
    FROM dw) WHERE rn = 1
),
lab AS (SELECT win.*, m.ne_name, m.cnum, m.band, m.jc_sapid FROM win JOIN {dim} m ON {dim_join})
SELECT imsi, partition_date, {', '.join(cols)}{', circle' if extra else ''}
FROM lab GROUP BY {extra}imsi, partition_date
"""


MOST_USED_CELLS_SQL = (
    "WITH"
    + DECODED_CTE
    + ","
    + _COHORT_PARAMS
    + """,
dim AS (
  SELECT * FROM dec
  WHERE snapshot_date = replace((SELECT day FROM pday), '-', '') AND substring(ecgi, 4, 3) = (SELECT mnc FROM pc)
),"""
    + _most_used_sql("cs", "dim", "", "win.end_cell_id = m.end_cell_id")
)


SUBSCRIBER_CELL_HOURS_SQL = (
    "WITH"
    + _COHORT_PARAMS
    + ",\nhs AS (SELECT * FROM hourly_sessions WHERE circle = (SELECT circle_slug FROM pc)"
    + " AND partition_date = (SELECT day FROM pday) AND imsi IS NOT NULL)\n"
    + _rollup_sql("hs")
)

DURATION_COHORT_SQL = (
    "WITH"
    + _COHORT_PARAMS
    + """
SELECT imsi, CAST(sum(tot_duration) AS BIGINT) AS tot_duration FROM hourly_sessions
WHERE circle = (SELECT circle_slug FROM pc) AND partition_date = (SELECT day FROM pday) AND imsi IS NOT NULL
GROUP BY imsi HAVING sum(tot_duration) BETWEEN 3600 AND 7200
ORDER BY imsi LIMIT 101
"""
)

TOP_CELLS_PER_SUBSCRIBER_SQL = """
WITH d AS (
  SELECT imsi, partition_date, end_cell_id, CAST(coalesce(sum(tot_duration), 0) AS BIGINT) AS dwell
  FROM hourly_sessions WHERE imsi IS NOT NULL AND end_cell_id IS NOT NULL GROUP BY ALL
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY imsi, partition_date ORDER BY dwell DESC, end_cell_id) AS INTEGER)
               AS cell_rank FROM d)
SELECT imsi, partition_date, cell_rank, end_cell_id, dwell FROM r WHERE cell_rank <= 3
"""

VOICE_QUALITY_BY_CELL_SQL = """
WITH v AS (
  SELECT circle, partition_date, end_cell_id, CAST(coalesce(sum(voice_duration), 0) AS BIGINT) AS voice_sec,
         coalesce(sum(TRY_CAST(string_split(misc1, ';')[5] AS DOUBLE)), 0.0) AS bad_voice_sec,
         count(DISTINCT imsi) AS subscribers
  FROM hourly_sessions WHERE end_cell_id IS NOT NULL GROUP BY ALL
)
SELECT circle, partition_date, end_cell_id, voice_sec, bad_voice_sec, bad_voice_sec / NULLIF(voice_sec, 0) AS bad_voice_share,
       subscribers
FROM v
"""

POOR_COVERAGE_CELLS_SQL = """
WITH c AS (
  SELECT circle, partition_date, end_cell_id,
         CAST(coalesce(sum(rsrp_data_good_duration + rsrp_data_average_duration + rsrp_data_poor_duration), 0) AS BIGINT)
           AS coverage_sec,
         CAST(coalesce(sum(rsrp_data_poor_duration), 0) AS BIGINT) AS poor_sec
  FROM hourly_sessions WHERE end_cell_id IS NOT NULL GROUP BY ALL
),
f AS (SELECT *, CAST(poor_sec AS DOUBLE) / NULLIF(coverage_sec, 0) AS poor_share FROM c WHERE coverage_sec >= 600)
SELECT *, CAST(row_number() OVER (PARTITION BY circle, partition_date ORDER BY poor_share DESC, end_cell_id) AS INTEGER)
          AS poor_rank
FROM f
"""

DOMINANT_ENVIRONMENT_SHARE_SQL = f"""
WITH e AS (
  SELECT circle, partition_date, imsi, {_ENV_CASE} AS env, tot_duration FROM hourly_sessions
  WHERE imsi IS NOT NULL AND environment IN ('indoor', 'outdoor stationary', 'mobile')
),
p AS (
  SELECT circle, partition_date, imsi,
         coalesce(sum(tot_duration) FILTER (WHERE env = 'IND'), 0) AS IND_hsi_sec,
         coalesce(sum(tot_duration) FILTER (WHERE env = 'MOB'), 0) AS MOB_hsi_sec,
         coalesce(sum(tot_duration) FILTER (WHERE env = 'ODS'), 0) AS ODS_hsi_sec
  FROM e GROUP BY ALL
),
d AS (SELECT circle, partition_date, {_DOMINANT} AS dominant_env, count(*) AS subscribers FROM p GROUP BY ALL)
SELECT *, subscribers / sum(subscribers) OVER (PARTITION BY circle, partition_date) AS share FROM d
"""

_NETWORK_WITH = (
    "WITH"
    + DECODED_CTE
    + ","
    + HOURLY_CTE.format(where="")
    + """,
adim AS (
  SELECT r.circle_slug AS circle, r.mcc, r.mnc, d.*,
         substring(d.snapshot_date, 1, 4) || '-' || substring(d.snapshot_date, 5, 2) || '-' || substring(d.snapshot_date, 7, 2)
           AS dim_day
  FROM dec d JOIN circle_registry r ON substring(d.ecgi, 4, 3) = r.mnc
),
nct AS (
  SELECT d.circle, t.partition_date, t.hour, d.end_cell_id, t.ipthruavg_kbps
  FROM tpp t JOIN adim d ON t.ne_name = d.ne_name AND t.cnum = d.cnum AND t.partition_date = d.dim_day
  WHERE starts_with(d.end_cell_id, d.mcc || d.mnc)
),
ns AS (
  SELECT * FROM hourly_sessions
  WHERE imsi IS NOT NULL AND circle IN (SELECT circle_slug FROM circle_registry)
)
"""
)

NETWORK_EXPERIENCE_SUMMARY_SQL = (
    _NETWORK_WITH
    + f""",
r AS ({_rollup_sql('ns', 'circle, ')}),
fl AS (
  SELECT r.*, coalesce(ct.ipthruavg_kbps < 1024, false) AS f1, coalesce(ct.ipthruavg_kbps < 2024, false) AS f2
  FROM r LEFT JOIN nct ct ON r.circle = ct.circle AND r.partition_date = ct.partition_date AND r.hour = ct.hour
                          AND r.end_cell_id = ct.end_cell_id
),
s AS ({_pivot_sql('circle, partition_date, imsi')})
SELECT {_SUMMARY_COLS.replace(', circle', '')}, circle FROM (SELECT *, {_DOMINANT} AS dominant_env FROM s)
"""
)

NETWORK_MOST_USED_CELLS_SQL = (
    _NETWORK_WITH
    + ","
    + _most_used_sql(
        "ns", "adim", "circle, ",
        "win.circle = m.circle AND win.partition_date = m.dim_day AND win.end_cell_id = m.end_cell_id",
    )
)

NETWORK_BAD_EXPERIENCE_PCT_SQL = (
    "SELECT partition_date, imsi, "
    + ", ".join(
        f"{_pct(f'{e}_{num}', f'{e}_{den}')} AS {e}_{name}"
        for e in ops.ENV_ORDER
        for name, num, den in [
            ("bad_hsi_1M_pct", "bad_hsi_1M_sec", "hsi_sec"),
            ("bad_hsi_2M_pct", "bad_hsi_2M_sec", "hsi_sec"),
            ("bad_cv_pct", "bad_coverage_sec", "coverage_sec"),
            ("bad_voice_pct", "bad_voice_sec", "voice_sec"),
        ]
    )
    + ", circle FROM ("
    + NETWORK_EXPERIENCE_SUMMARY_SQL
    + ") summ"
)

_BAD_VOICE = "TRY_CAST(string_split(misc1, ';')[5] AS DOUBLE)"


def _tag_columns(tag: str) -> str:
    """Six sums and three shares of one tag."""
    pairs = [("hsi", "total_rrc_duration", "CASE WHEN slow THEN total_rrc_duration END", "hsi"),
             ("coverage", "total_rrc_duration_rsrp", "bad_rsrp_rrc_duration_rsrp", "cv"),
             ("voice", "voice_duration", "voice_any_condition_duration", "voice")]
    whole = {n: f"coalesce(sum({x}) FILTER (WHERE env = '{tag}'), 0)" for n, x, _, _ in pairs}
    bad = {n: f"coalesce(sum({x}) FILTER (WHERE env = '{tag}'), 0)" for n, _, x, _ in pairs}
    sums = [f"CAST({whole[n]} AS BIGINT) AS {tag}_{n}_sec, CAST({bad[n]} AS {'DOUBLE' if n == 'voice' else 'BIGINT'}) AS {tag}_bad_{n}_sec" for n in whole]
    return ", ".join([*sums, *[f"{_pct(bad[n], whole[n])} AS {tag}_bad_{short}_pct" for n, _, _, short in pairs]])


_TAG_ROLLUP = _rollup_sql("cs", "circle, ").replace(_ENV_CASE, "env_tag").split("WHERE environment")[0] + "GROUP BY ALL"

IN_OUT_EXPERIENCE_PCT_SQL = (
    _NETWORK_WITH
    + rf""",
cs AS (
  SELECT ns.*, CASE WHEN environment IN ('indoor', 'outdoor stationary') THEN 'in' ELSE 'out' END AS env_tag
  FROM ns JOIN cohort c ON regexp_full_match(trim(c.imsi), '[0-9]+') AND ns.imsi = TRY_CAST(trim(c.imsi) AS BIGINT)
),
r AS ({_TAG_ROLLUP}),
fl AS (SELECT r.*, coalesce(ipthruavg_kbps < 2048, false) AS slow FROM r LEFT JOIN nct USING (circle, partition_date, hour, end_cell_id))
SELECT circle, partition_date, imsi, {_tag_columns('in')}, {_tag_columns('out')}
FROM fl GROUP BY circle, partition_date, imsi
"""
)

CELL_EXPERIENCE_IMPACT_SQL = (
    _NETWORK_WITH
    + f""",
x AS (
  SELECT *, coalesce(tot_duration, 0) AS t, coalesce(rsrp_data_poor_duration, 0) AS p, coalesce({_BAD_VOICE}, 0.0) AS v,
         (circle, partition_date, hour, end_cell_id) IN
           (SELECT (circle, partition_date, hour, end_cell_id) FROM nct WHERE ipthruavg_kbps < 1024) AS slow
  FROM ns WHERE end_cell_id IS NOT NULL
),
c AS (
  SELECT circle, partition_date, end_cell_id, count(DISTINCT imsi) AS subscribers,
         count(DISTINCT imsi) FILTER (WHERE (slow AND t > 0) OR p > 0 OR v > 0) AS harmed,
         CAST(sum(t) AS BIGINT) AS hsi_sec, CAST(coalesce(sum(t) FILTER (WHERE slow), 0) AS BIGINT) AS slow_sec,
         CAST(sum(p) AS BIGINT) AS poor_sec, sum(v) AS bad_voice_sec
  FROM x GROUP BY ALL
)
SELECT *, CAST(row_number() OVER (PARTITION BY circle, partition_date ORDER BY harmed DESC, end_cell_id) AS INTEGER) AS impact_rank FROM c
"""
)
