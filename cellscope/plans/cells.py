"""Cell jobs: inventory decoding, cell dimension, hourly throughput and inventory history.

Defaults: the latest snapshot or counter day, and the circle with the most
cells in that day's snapshot.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.functions import cells as fc
from cellscope.operators import cells as ops
from cellscope.operators import names
from cellscope.operators.experience import cohort_sessions
from cellscope.plans.feeds import Feeds, circle_slug, largest_circle, latest_day, latest_snapshot_day
from cellscope.session import shared_dir, table_dir
from cellscope.sources import sinks
from cellscope.sources.tables import inventory_snapshot


def _circle_day(f: Feeds, circle: str | None, day: str | None, day_from: str = "inventory") -> tuple[str, str]:
    if day is None:
        day = latest_snapshot_day(f.cell_inventory) if day_from == "inventory" else latest_day(f.cell_counters)
    if circle is None:
        circle = largest_circle(f.cell_inventory, f.circle_registry, day)
    return circle, day


# ---------------------------------------------------------------------------
# decoders over every snapshot


def decode_cell_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band and carrier of every inventory row."""
    d = ops.decode(Feeds(spark, data_dir).cell_inventory)
    return d.select("snapshot_date", "ecgi", "end_cell_id", "local_id", "band")


def decode_cell_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counter cell number of every inventory row."""
    d = ops.decode(Feeds(spark, data_dir).cell_inventory)
    return d.select("snapshot_date", "ecgi", "end_cell_id", "local_id", "cnum")


def decode_cell_sectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sector label of every inventory row."""
    inv = Feeds(spark, data_dir).cell_inventory
    return inv.select("snapshot_date", "ecgi", "sector", fc.sector_id("sector").alias("sectorID"))


def network_element_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network element and sector names of every inventory row."""
    d = ops.decode(Feeds(spark, data_dir).cell_inventory)
    return d.select("snapshot_date", "ecgi", "ne_name", "sectorName")


def coarse_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band without carrier of every inventory row."""
    d = ops.decode(Feeds(spark, data_dir).cell_inventory)
    return d.select("snapshot_date", "ecgi", "end_cell_id", F.col("coarse_band").alias("band"))


# ---------------------------------------------------------------------------
# one circle and day


def cell_dimension(spark: SparkSession, data_dir: str, circle: str | None = None, day: str | None = None) -> DataFrame:
    """Decoded inventory of one circle and day."""
    f = Feeds(spark, data_dir)
    circle, day = _circle_day(f, circle, day)
    return ops.cell_dimension(f.cell_inventory, f.circle_registry, circle, day)


BOX_HALF_WIDTH_DEG = 0.05


def cells_in_box(
    spark: SparkSession,
    data_dir: str,
    circle: str | None = None,
    day: str | None = None,
    south: float | None = None,
    west: float | None = None,
    north: float | None = None,
    east: float | None = None,
) -> DataFrame:
    """Decoded cells inside a latitude/longitude box (bounds included).

    Without bounds the box is centred on the circle's mean cell position,
    0.05 degrees each way.
    """
    f = Feeds(spark, data_dir)
    circle, day = _circle_day(f, circle, day)
    dim = ops.cell_dimension(f.cell_inventory, f.circle_registry, circle, day)
    if None in (south, west, north, east):
        c = dim.agg(
            F.avg(F.col("cell_lat").try_cast("double")).alias("lat"),
            F.avg(F.col("cell_long").try_cast("double")).alias("lon"),
        ).first()
        south, north = c["lat"] - BOX_HALF_WIDTH_DEG, c["lat"] + BOX_HALF_WIDTH_DEG
        west, east = c["lon"] - BOX_HALF_WIDTH_DEG, c["lon"] + BOX_HALF_WIDTH_DEG
    return ops.cells_in_box(dim, south, west, north, east)


def hourly_cell_throughput(
    spark: SparkSession, data_dir: str, days: Iterable[str] | None = None, qcis: Sequence[str] = ("QCI9",)
) -> DataFrame:
    """Hourly downlink kbit/s per network element, cell number and ne_id (default: every day)."""
    return ops.hourly_throughput(Feeds(spark, data_dir).cell_counters, days, qcis)


def cell_throughput(
    spark: SparkSession,
    data_dir: str,
    circle: str | None = None,
    day: str | None = None,
    extract_dir: str | None = None,
    qcis: Sequence[str] = ("QCI9",),
) -> DataFrame:
    """Hourly throughput joined to the circle's decoded inventory; appended as an extract."""
    f = Feeds(spark, data_dir)
    circle, day = _circle_day(f, circle, day, day_from="counters")
    shared_dir(spark)
    out = ops.cell_throughput(f.cell_counters, f.cell_inventory, f.circle_registry, circle, day, qcis).checkpoint()  # written and returned
    target = extract_dir or table_dir(spark, "cell_throughput_extract", data_dir)
    out.write.mode("append").orc(target)
    return out


def data_voice_cell_throughput(spark: SparkSession, data_dir: str, qcis: Sequence[str] = ("QCI9", "QCI1")) -> DataFrame:
    """Hourly throughput of every circle and day over a list of QoS classes together, by default data and voice."""
    f = Feeds(spark, data_dir)
    return ops.all_circle_throughput(f.cell_counters, f.cell_inventory, f.circle_registry, None, sorted(set(qcis))).drop("circle_slug")


def hour_slice_throughput(
    spark: SparkSession, data_dir: str, circle: str | None = None, day: str | None = None, hour: str = "11", sessions_table: str | None = None
) -> DataFrame:
    """Cell throughput of one hour; the cohort's sessions of the same circle, day and hour go to a second table.

    The second table is versioned: a re-run replaces the hour's sessions. Read it
    with :func:`cohort_hour_sessions`.
    """
    f = Feeds(spark, data_dir)
    circle, day = _circle_day(f, circle, day, day_from="counters")
    sessions = cohort_sessions(f.hourly_sessions, f.cohort, circle_slug(f.circle_registry, circle), day).where(F.col("hour") == hour)
    slice_key = spark.createDataFrame([(circle, day, hour)], "circle_code string, partition_date string, hour string")
    table = sessions_table or table_dir(spark, "cohort_hour_sessions", data_dir)
    sinks.write_version(sessions.withColumn("circle_code", F.lit(circle)), table, sinks.new_version(), slice_key, slice_key.columns)
    return ops.cell_throughput(f.cell_counters, f.cell_inventory, f.circle_registry, circle, day).where(F.col("hour") == hour)


def cohort_hour_sessions(spark: SparkSession, data_dir: str, sessions_table: str | None = None) -> DataFrame:
    """The cohort's sessions of every hour that :func:`hour_slice_throughput` was run for, with ``circle_code``."""
    f = Feeds(spark, data_dir)
    schema = cohort_sessions(f.hourly_sessions, f.cohort, "", "").withColumn("circle_code", F.lit("")).schema
    table = sessions_table or table_dir(spark, "cohort_hour_sessions", data_dir)
    return sinks.read_current(spark, table, schema, ["circle_code", "partition_date", "hour"])


def low_throughput_cell_hours(
    spark: SparkSession, data_dir: str, circle: str | None = None, day: str | None = None,
    low: float = ops.LOW_KBPS, high: float = ops.HIGH_KBPS,
) -> DataFrame:
    """Cell-hours below 2024 kbit/s with flags for both limits."""
    f = Feeds(spark, data_dir)
    circle, day = _circle_day(f, circle, day, day_from="counters")
    tp = ops.cell_throughput(f.cell_counters, f.cell_inventory, f.circle_registry, circle, day)
    return ops.low_throughput_hours(tp, low, high)


# ---------------------------------------------------------------------------
# every circle of a day


def band_throughput_summary(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Cell-hours, mean, extremes and low share of throughput per circle, band and hour."""
    f = Feeds(spark, data_dir)
    day = day or latest_day(f.cell_counters)
    tp = ops.all_circle_throughput(f.cell_counters, f.cell_inventory, f.circle_registry, day)
    return ops.band_summary(tp)


def approx_throughput_quantiles(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of hourly throughput per band."""
    f = Feeds(spark, data_dir)
    day = day or latest_day(f.cell_counters)
    tp = ops.all_circle_throughput(f.cell_counters, f.cell_inventory, f.circle_registry, day)
    return ops.throughput_quantiles(tp)


def counter_inventory_match(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """Hourly throughput groups matching each circle's inventory, and those matching none."""
    f = Feeds(spark, data_dir)
    day = day or latest_day(f.cell_counters)
    tp = ops.hourly_throughput(f.cell_counters, day)
    dims = ops.all_circle_dimensions(f.cell_inventory, f.circle_registry, day)
    return ops.counter_match(tp, dims)


def counter_name_repair(spark: SparkSession, data_dir: str, max_edits: int = names.MAX_EDITS) -> DataFrame:
    """The inventory cell meant by each counter name that matches none, per day, so that its throughput is not lost."""
    f = Feeds(spark, data_dir)
    dims = ops.all_circle_dimensions(f.cell_inventory, f.circle_registry, None)
    return names.counter_name_repair(f.cell_counters, dims, max_edits)


def silent_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every circle and snapshot that carried no session and sent no counters that day."""
    f = Feeds(spark, data_dir)
    dims = ops.all_circle_dimensions(f.cell_inventory, f.circle_registry, None)
    return ops.silent_cells(dims, f.radio_sessions, f.hourly_sessions, f.cell_counters)


# ---------------------------------------------------------------------------
# snapshots


def inventory_snapshot_load(spark: SparkSession, data_dir: str, day: str | None = None) -> DataFrame:
    """The rows of one day's inventory snapshot, coordinates renamed."""
    f = Feeds(spark, data_dir)
    day = day or latest_snapshot_day(f.cell_inventory)
    return inventory_snapshot(f.cell_inventory, day)


def _two_latest_snapshots(inventory: DataFrame) -> tuple[str, str]:
    snaps = [r[0] for r in inventory.select("snapshot_date").distinct().orderBy(F.col("snapshot_date").desc()).limit(2).collect()]
    if len(snaps) < 2:
        raise ValueError("need two snapshots")
    return snaps[1], snaps[0]


def inventory_change_log(spark: SparkSession, data_dir: str, old: str | None = None, new: str | None = None) -> DataFrame:
    """Cells added, removed or changed between two snapshots (default: the two latest)."""
    inv = Feeds(spark, data_dir).cell_inventory
    if old is None or new is None:
        old, new = _two_latest_snapshots(inv)
    return ops.change_log(inv, old, new)


def cell_dimension_history(spark: SparkSession, data_dir: str, history_table: str | None = None) -> DataFrame:
    """Versioned cell dimension with validity ranges, merged snapshot by snapshot.

    The history table is versioned (see :mod:`cellscope.sources.sinks`): each
    merge writes the whole history after merging one snapshot, labelled
    ``merged_through``. New snapshots are merged in date order on top of the
    latest state read back from storage, which also cuts the lineage at every
    merge. Merging a snapshot that is already merged changes nothing; a
    snapshot older than the latest merged one is merged from the state before
    it, and the later snapshots are merged again.
    """
    inv = Feeds(spark, data_dir).cell_inventory
    table = history_table or table_dir(spark, "cell_dimension_history", data_dir)
    # One row per snapshot day: a short list.
    snapshots = sorted(r[0] for r in inv.select("snapshot_date").distinct().collect())
    if not snapshots:
        raise ValueError("no inventory snapshots")
    merged = _merged_snapshots(spark, table)
    pending = [d for d in snapshots if d not in merged]
    if pending:
        start = min(pending)
        base = [d for d in merged if d < start]
        history = _history_state(spark, table, max(base)) if base else None
        for d in [d for d in snapshots if d >= start]:
            state = ops.merge_snapshot(history, inv, d).withColumn("merged_through", F.lit(d))
            scope = spark.createDataFrame([(d,)], "merged_through string")
            sinks.write_version(state, table, sinks.new_version(), scope, ["merged_through"])
            history = _history_state(spark, table, d)
    return _history_state(spark, table, snapshots[-1])


_STATE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in [*ops.HISTORY_COLUMNS, "merged_through"]])


def cell_throughput_history(spark: SparkSession, data_dir: str, qcis: Sequence[str] = ("QCI9",)) -> DataFrame:
    """Hourly throughput of every day labelled with the inventory version valid that day.

    Uses the versioned cell dimension (one row per run of identical values of
    a cell), so a cell whose band or sector changed between snapshots carries
    the values of the day measured.
    """
    f = Feeds(spark, data_dir)
    history = ops.dimension_history(f.cell_inventory)
    return ops.throughput_with_versions(ops.hourly_throughput(f.cell_counters, None, qcis), history)


def _merged_snapshots(spark: SparkSession, table: str) -> list[str]:
    """Snapshots already merged into the history table."""
    try:
        scopes = spark.read.schema("merged_through string").parquet(f"{table}/_scope/{sinks.VERSION}=*/{sinks.ATTEMPT}=*")
        return sorted(r[0] for r in scopes.distinct().collect())
    except AnalysisException:
        return []


def _history_state(spark: SparkSession, table: str, snapshot: str) -> DataFrame:
    cur = sinks.read_current(spark, table, _STATE_SCHEMA, ["merged_through"])
    return cur.where(F.col("merged_through") == F.lit(snapshot)).drop("merged_through")


# ---------------------------------------------------------------------------
# reference SQL (DuckDB)


def band_case_sql(expr: str, coarse: bool = False) -> str:
    whens = " ".join(
        f"WHEN {expr} IN ({', '.join(map(str, ids))}) THEN '{b.split('c')[0] if coarse else b}'"
        for b, ids in fc.BAND_LOCAL_IDS.items()
    )
    return f"CASE {whens} ELSE 'unmapped' END"


def cnum_case_sql(expr: str) -> str:
    whens = " ".join(f"WHEN {i} THEN 'cNum{n}'" for i, n in fc.CELL_NUMBERS.items())
    return f"coalesce(CASE {expr} {whens} END, 'NA')"


def decoded_cte(source: str = "cell_inventory") -> str:
    """CTEs ``e``, ``l`` and ``dec``: every decoded label of the rows of ``source``."""
    return f"""
e AS (SELECT *, substring(ecgi, 1, 6) || lpad(cell_id, 9, '0') AS end_cell_id FROM {source}),
l AS (
  SELECT *, CASE WHEN regexp_full_match(substring(end_cell_id, 7, 9), '[0-9]{{9}}')
                 THEN CAST(CAST(substring(end_cell_id, 7, 9) AS BIGINT) % 256 AS INTEGER) END AS local_id,
         CASE WHEN sector IN ('1', '4') THEN 'alpha' WHEN sector IN ('2', '5') THEN 'beta'
              WHEN sector IN ('3', '6') THEN 'gamma' ELSE 'alpha' END AS sectorID,
         CASE WHEN contains(sap_id, 'ISC') OR contains(sap_id, 'OSC')
                   OR (contains(sap_id, 'ESC') AND (starts_with(enb_name, 'SMC') OR starts_with(enb_name, 'SWC')))
              THEN sap_id || '-' || enb_name ELSE sap_id END AS ne_name
  FROM e
),
dec AS (
  SELECT *, {band_case_sql('local_id')} AS band, {band_case_sql('local_id', True)} AS coarse_band,
         {cnum_case_sql('local_id')} AS cnum,
         CASE WHEN contains(ne_name, '-ENB-') THEN substring(ne_name, 1, 10) || substring(ne_name, 15, 10) || '-MACRO-' || sectorID
              WHEN contains(ne_name, '-ISC-') THEN ne_name || '-ISC-' || sectorID
              WHEN contains(ne_name, '-OSC-') THEN ne_name || '-OSC-' || sectorID
              WHEN contains(ne_name, '-ESC-') THEN ne_name || '-ESC-' || sectorID
              WHEN contains(ne_name, '-IBS-') THEN ne_name || '-IBS-' || sectorID
              ELSE ne_name || '-' || sectorID END AS sectorName
  FROM l
)
"""


DECODED_CTE = decoded_cte()

DECODE_CELL_BANDS_SQL = "WITH" + DECODED_CTE + "SELECT snapshot_date, ecgi, end_cell_id, local_id, band FROM dec"
DECODE_CELL_NUMBERS_SQL = "WITH" + DECODED_CTE + "SELECT snapshot_date, ecgi, end_cell_id, local_id, cnum FROM dec"
DECODE_CELL_SECTORS_SQL = "WITH" + DECODED_CTE + "SELECT snapshot_date, ecgi, sector, sectorID FROM dec"
NETWORK_ELEMENT_NAME_SQL = "WITH" + DECODED_CTE + "SELECT snapshot_date, ecgi, ne_name, sectorName FROM dec"
COARSE_BANDS_SQL = "WITH" + DECODED_CTE + "SELECT snapshot_date, ecgi, end_cell_id, coarse_band AS band FROM dec"

_DIM_COLS = ", ".join(ops.DIMENSION_COLUMNS)

# Parameters: the latest snapshot and the circle with the most rows in it.
_INVENTORY_PARAMS = """,
pd AS (SELECT max(snapshot_date) AS snap FROM cell_inventory),
pc AS (
  SELECT r.circle_code, r.circle_slug, r.mcc, r.mnc FROM cell_inventory i JOIN circle_registry r
    ON substring(i.ecgi, 4, 3) = r.mnc
  WHERE i.snapshot_date = (SELECT snap FROM pd)
  GROUP BY ALL ORDER BY count(*) DESC, r.circle_code LIMIT 1
),
dim AS (
  SELECT *, latitude AS cell_lat, longitude AS cell_long FROM dec
  WHERE snapshot_date = (SELECT snap FROM pd) AND substring(ecgi, 4, 3) = (SELECT mnc FROM pc)
)
"""

CELL_DIMENSION_SQL = "WITH" + DECODED_CTE + _INVENTORY_PARAMS + f"SELECT {_DIM_COLS} FROM dim"

CELLS_IN_BOX_SQL = (
    "WITH"
    + DECODED_CTE
    + _INVENTORY_PARAMS
    + f""",
c AS (SELECT avg(TRY_CAST(cell_lat AS DOUBLE)) AS lat, avg(TRY_CAST(cell_long AS DOUBLE)) AS lon FROM dim)
SELECT {_DIM_COLS} FROM dim, c
WHERE TRY_CAST(cell_lat AS DOUBLE) BETWEEN c.lat - {BOX_HALF_WIDTH_DEG} AND c.lat + {BOX_HALF_WIDTH_DEG}
  AND TRY_CAST(cell_long AS DOUBLE) BETWEEN c.lon - {BOX_HALF_WIDTH_DEG} AND c.lon + {BOX_HALF_WIDTH_DEG}
"""
)

HOURLY_CTE = """
h AS (
  SELECT partition_date, substring(event_time, 12, 2) AS hour, ne_name, cnum, ne_id,
         sum(ipthruthpvodlbyte_kbytes) AS kb, sum(ipthruthpdltime_ms) AS ms
  FROM cell_counters WHERE cnum IS NOT NULL AND qci IN ('QCI9') {where}
  GROUP BY ALL
),
tp AS (
  SELECT partition_date, hour, ne_name, cnum, ne_id,
         CAST(round(CAST(CAST(CAST(kb AS DOUBLE) / NULLIF(ms, 0) * 8000 AS VARCHAR) AS DECIMAL(38, 20)), 2) AS DOUBLE)
           AS ipthruavg_kbps
  FROM h
),
tpp AS (SELECT * FROM tp WHERE ipthruavg_kbps > 0)
"""

HOURLY_CELL_THROUGHPUT_SQL = (
    "WITH" + HOURLY_CTE.format(where="") + "SELECT partition_date, hour, ne_name, cnum, ne_id, ipthruavg_kbps FROM tpp"
)

# Parameters: the latest counter day and the circle with the most cells in that day's snapshot.
_COUNTER_PARAMS = """,
pday AS (SELECT max(partition_date) AS day FROM cell_counters),
pd AS (SELECT replace((SELECT day FROM pday), '-', '') AS snap),
pc AS (
  SELECT r.circle_code, r.circle_slug, r.mcc, r.mnc FROM cell_inventory i JOIN circle_registry r
    ON substring(i.ecgi, 4, 3) = r.mnc
  WHERE i.snapshot_date = (SELECT snap FROM pd)
  GROUP BY ALL ORDER BY count(*) DESC, r.circle_code LIMIT 1
),
dim AS (
  SELECT *, latitude AS cell_lat, longitude AS cell_long FROM dec
  WHERE snapshot_date = (SELECT snap FROM pd) AND substring(ecgi, 4, 3) = (SELECT mnc FROM pc)
    AND starts_with(end_cell_id, (SELECT mcc || mnc FROM pc))
),
ct AS (
  SELECT t.ne_name, t.cnum, t.partition_date, t.hour, t.ne_id, t.ipthruavg_kbps, d.end_cell_id, d.sap_id,
         d.service_centre, d.jc_sapid, d.state, d.enb_id, d.band, d.cell_lat, d.cell_long, d.sectorName, d.city
  FROM tpp t JOIN dim d ON t.ne_name = d.ne_name AND t.cnum = d.cnum
)
"""

_CT_WITH = (
    "WITH"
    + DECODED_CTE
    + ","
    + HOURLY_CTE.format(where="AND partition_date = (SELECT max(partition_date) FROM cell_counters)")
    + _COUNTER_PARAMS
)

CELL_THROUGHPUT_SQL = _CT_WITH + "SELECT * FROM ct"

HOUR_SLICE_THROUGHPUT_SQL = (
    _CT_WITH
    + "SELECT * FROM ct WHERE hour = '11'"
)

LOW_THROUGHPUT_CELL_HOURS_SQL = (
    _CT_WITH
    + """
SELECT end_cell_id, ne_name, cnum, band, sectorName, partition_date, hour, ne_id, ipthruavg_kbps,
       CASE WHEN ipthruavg_kbps < 1024 THEN 1 ELSE 0 END AS below_1m, 1 AS below_2m
FROM ct WHERE ipthruavg_kbps < 2024
"""
)

COUNTER_NAME_REPAIR_SQL = (
    "WITH"
    + DECODED_CTE
    + """,
names AS (SELECT partition_date AS day, ne_name, cnum, count(*) AS counter_rows FROM cell_counters WHERE cnum IS NOT NULL GROUP BY ALL),
cells AS (
  SELECT DISTINCT substr(d.snapshot_date, 1, 4) || '-' || substr(d.snapshot_date, 5, 2) || '-' || substr(d.snapshot_date, 7, 2) AS day, d.ne_name, d.cnum
  FROM dec d JOIN circle_registry r ON substring(d.ecgi, 4, 3) = r.mnc WHERE d.ne_name IS NOT NULL AND d.cnum IS NOT NULL
),
lost AS (SELECT * FROM names n WHERE NOT EXISTS (SELECT 1 FROM cells c WHERE (c.day, c.ne_name, c.cnum) = (n.day, n.ne_name, n.cnum))),
free AS (SELECT * FROM cells c WHERE NOT EXISTS (SELECT 1 FROM names n WHERE (c.day, c.ne_name, c.cnum) = (n.day, n.ne_name, n.cnum))),
near AS (
  SELECT l.day, l.ne_name, l.cnum, f.ne_name AS other, levenshtein(lower(trim(l.ne_name)), lower(trim(f.ne_name))) AS edits
  FROM lost l JOIN free f ON l.day = f.day AND l.cnum = f.cnum
),
best AS (SELECT *, min(edits) OVER (PARTITION BY day, ne_name, cnum) AS least FROM near WHERE edits <= 2),
found AS (SELECT day, ne_name, cnum, least, list_sort(list(other)) AS candidates FROM best WHERE edits = least GROUP BY ALL)
SELECT l.day, l.ne_name, l.cnum, l.counter_rows, CAST(f.least AS INT) AS edits, coalesce(f.candidates, []) AS candidates,
       CASE WHEN len(f.candidates) = 1 THEN f.candidates[1] END AS proposal
FROM lost l LEFT JOIN found f ON (l.day, l.ne_name, l.cnum) = (f.day, f.ne_name, f.cnum)
"""
)

_ALL_CIRCLES = """,
pday AS (SELECT max(partition_date) AS day FROM cell_counters),
adim AS (
  SELECT r.circle_code, r.mcc, r.mnc, d.*, d.latitude AS cell_lat, d.longitude AS cell_long
  FROM dec d JOIN circle_registry r ON substring(d.ecgi, 4, 3) = r.mnc
  WHERE d.snapshot_date = replace((SELECT day FROM pday), '-', '')
)
"""

_ALL_WITH = (
    "WITH"
    + DECODED_CTE
    + ","
    + HOURLY_CTE.format(where="AND partition_date = (SELECT max(partition_date) FROM cell_counters)")
    + _ALL_CIRCLES
)

BAND_THROUGHPUT_SUMMARY_SQL = (
    _ALL_WITH
    + """,
act AS (
  SELECT d.circle_code, d.band, t.hour, t.ipthruavg_kbps FROM tpp t JOIN adim d
    ON t.ne_name = d.ne_name AND t.cnum = d.cnum AND starts_with(d.end_cell_id, d.mcc || d.mnc)
)
SELECT circle_code, band, hour, count(*) AS cell_hours, avg(ipthruavg_kbps) AS avg_kbps,
       min(ipthruavg_kbps) AS min_kbps, max(ipthruavg_kbps) AS max_kbps,
       count(*) FILTER (WHERE ipthruavg_kbps < 1024) / count(*) AS low_share
FROM act GROUP BY ALL
"""
)

COUNTER_INVENTORY_MATCH_SQL = (
    _ALL_WITH
    + """,
keys AS (SELECT DISTINCT circle_code, ne_name, cnum FROM adim),
m AS (SELECT k.circle_code, t.ne_name, t.cnum FROM tpp t JOIN keys k ON t.ne_name = k.ne_name AND t.cnum = k.cnum),
u AS (SELECT NULL::VARCHAR AS circle_code, ne_name, cnum FROM tpp t
      WHERE NOT EXISTS (SELECT 1 FROM keys k WHERE k.ne_name = t.ne_name AND k.cnum = t.cnum)),
b AS (SELECT * FROM m UNION ALL SELECT * FROM u)
SELECT circle_code, count(*) AS groups, count(DISTINCT (ne_name, cnum)) AS distinct_cells FROM b GROUP BY circle_code
"""
)

INVENTORY_SNAPSHOT_LOAD_SQL = """
SELECT ecgi, cell_id, sap_id, service_centre, enb_name, jc_sapid, state, sector, earfcn_dl, enb_id, city,
       latitude AS cell_lat, longitude AS cell_long
FROM cell_inventory WHERE snapshot_date = (SELECT max(snapshot_date) FROM cell_inventory)
"""

_INV_COLS = [c for c in ops.INVENTORY_COLUMNS if c != "ecgi"]

INVENTORY_CHANGE_LOG_SQL = f"""
WITH s AS (SELECT DISTINCT snapshot_date FROM cell_inventory ORDER BY snapshot_date DESC LIMIT 2),
pn AS (SELECT max(snapshot_date) AS new, min(snapshot_date) AS old FROM s),
o AS (SELECT DISTINCT {', '.join(ops.INVENTORY_COLUMNS)} FROM cell_inventory WHERE snapshot_date = (SELECT old FROM pn)),
n AS (SELECT DISTINCT {', '.join(ops.INVENTORY_COLUMNS)} FROM cell_inventory WHERE snapshot_date = (SELECT new FROM pn)),
j AS (
  SELECT coalesce(o.ecgi, n.ecgi) AS ecgi, o.ecgi IS NOT NULL AS in_old, n.ecgi IS NOT NULL AS in_new,
         list_filter([{', '.join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in sorted(_INV_COLS))}],
                     lambda x: x IS NOT NULL) AS diff
  FROM o FULL OUTER JOIN n ON o.ecgi = n.ecgi
)
SELECT ecgi,
       CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN in_old AND in_new THEN diff ELSE []::VARCHAR[] END AS changed_columns
FROM j WHERE NOT in_old OR NOT in_new OR len(diff) > 0
"""

_HISTORY_CTES = f"""
r AS (SELECT DISTINCT * FROM cell_inventory),
s AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS snap_no,
             lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_snapshot
      FROM (SELECT DISTINCT snapshot_date FROM cell_inventory)),
x AS (
  SELECT r.*, s.snap_no, s.next_snapshot,
    CASE WHEN lag(s.snap_no) OVER w IS NULL OR lag(s.snap_no) OVER w <> s.snap_no - 1
              OR {' OR '.join(f'lag(r.{c}) OVER w IS DISTINCT FROM r.{c}' for c in _INV_COLS)} THEN 1 ELSE 0 END AS is_start
  FROM r JOIN s USING (snapshot_date)
  WINDOW w AS (PARTITION BY r.ecgi ORDER BY s.snap_no)
),
v AS (SELECT *, sum(is_start) OVER (PARTITION BY ecgi ORDER BY snap_no ROWS UNBOUNDED PRECEDING) AS version FROM x)
"""

_HISTORY_SELECT = f"""
SELECT ecgi, {', '.join(f'arg_min_null({c}, snap_no) AS {c}' for c in _INV_COLS)},
       min(snapshot_date) AS valid_from, arg_max_null(next_snapshot, snap_no) AS valid_to
FROM v GROUP BY ecgi, version
"""

CELL_DIMENSION_HISTORY_SQL = "WITH " + _HISTORY_CTES + _HISTORY_SELECT

CELL_THROUGHPUT_HISTORY_SQL = (
    "WITH "
    + _HISTORY_CTES
    + ",\nhist AS ("
    + _HISTORY_SELECT
    + "),"
    + decoded_cte("hist")
    + ","
    + HOURLY_CTE.format(where="")
    + """
SELECT t.partition_date, t.hour, t.ne_name, t.cnum, t.ne_id, t.ipthruavg_kbps, d.ecgi, d.end_cell_id, d.band,
       d.sectorName, d.valid_from
FROM tpp t JOIN dec d ON t.ne_name = d.ne_name AND t.cnum = d.cnum
 AND replace(t.partition_date, '-', '') >= d.valid_from
 AND (d.valid_to IS NULL OR replace(t.partition_date, '-', '') < d.valid_to)
"""
)

SILENT_CELLS_SQL = (
    "WITH"
    + DECODED_CTE
    + """,
d AS (
  SELECT r.circle_code, strftime(strptime(snapshot_date, '%Y%m%d'), '%Y-%m-%d') AS day, end_cell_id, ne_name, cnum
  FROM dec JOIN circle_registry r ON substring(ecgi, 4, 3) = r.mnc WHERE end_cell_id IS NOT NULL
),
a AS (
  SELECT partition_date AS day, end_cell_id FROM radio_sessions
  UNION SELECT partition_date, end_cell_id FROM hourly_sessions
  UNION SELECT d.day, d.end_cell_id FROM d JOIN cell_counters c ON c.partition_date = d.day AND c.ne_name = d.ne_name AND c.cnum = d.cnum
),
c AS (SELECT circle_code, day, end_cell_id, coalesce(list_sort(list(DISTINCT ne_name) FILTER (WHERE ne_name IS NOT NULL)), []) AS ne_names FROM d GROUP BY ALL),
held AS (SELECT c.circle_code, c.day, c.end_cell_id FROM c JOIN a USING (day, end_cell_id))
SELECT *, (SELECT max(h.day) FROM held h WHERE h.circle_code = c.circle_code AND h.end_cell_id = c.end_cell_id AND h.day < c.day) AS last_active_day
FROM c ANTI JOIN a USING (day, end_cell_id)
"""
)
