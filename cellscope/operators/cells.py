"""Cell inventory decoding and hourly cell throughput.

The inventory is a daily snapshot of every cell. Decoding turns its raw ids
into the names the counters use (network element and cell number), the band
and carrier, and a sector label. Throughput is aggregated per cell-hour from
15-minute counters and labelled with the decoded inventory.

The inventory grows with the network, not with traffic; it is still joined
without a broadcast hint so Spark's size check (and AQE at run time) decides
between a broadcast and a shuffle join.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions import cells as fc
from cellscope.functions.text import decimal_number

INVENTORY_COLUMNS = [
    "ecgi", "cell_id", "sap_id", "service_centre", "enb_name", "jc_sapid", "state",
    "sector", "earfcn_dl", "enb_id", "city", "latitude", "longitude",
]
DIMENSION_COLUMNS = [
    "end_cell_id", "sap_id", "service_centre", "jc_sapid", "state", "enb_id", "band",
    "cell_lat", "cell_long", "ne_name", "cnum", "sectorName", "city",
]
THROUGHPUT_KEYS = ["partition_date", "hour", "ne_name", "cnum", "ne_id"]
LOW_KBPS = 1024.0
HIGH_KBPS = 2024.0


def decode(inventory: DataFrame) -> DataFrame:
    """Add every decoded label to inventory rows.

    Adds ``end_cell_id``, ``local_id``, ``band``, ``coarse_band``, ``cnum``,
    ``sectorID``, ``ne_name``, ``sectorName`` and ``city_code`` (a label the
    outputs do not carry). A malformed id never fails.
    """
    out = inventory.withColumn("end_cell_id", fc.end_cell_id("ecgi", "cell_id"))
    out = out.withColumn("local_id", fc.local_id("end_cell_id"))
    out = out.withColumns(
        {
            "band": fc.band("local_id"),
            "coarse_band": fc.coarse_band("local_id"),
            "cnum": fc.cell_number("local_id"),
            "sectorID": fc.sector_id("sector"),
            "ne_name": fc.ne_name("sap_id", "enb_name"),
            "city_code": fc.site_city_code("sap_id"),
        }
    )
    return out.withColumn("sectorName", fc.sector_name("ne_name", "sectorID"))


def circle_network(circle_registry: DataFrame, circle: str):
    """The registry row (code, slug, mcc, mnc) of a circle code.

    The registry is a small fixed dimension; the row is read once so the
    circle's network codes become literal filters on the scans.
    """
    row = (
        circle_registry.where(F.col("circle_code") == F.lit(circle))
        .select("circle_code", "circle_slug", "mcc", "mnc")
        .first()
    )
    if row is None:
        raise ValueError(f"unknown circle code: {circle}")
    return row


def cell_dimension(inventory: DataFrame, circle_registry: DataFrame, circle: str, day: str) -> DataFrame:
    """Decoded inventory of one circle and day.

    Keeps the day's snapshot rows whose MNC (ECGI characters 4-6) is the
    circle's; repeated rows stay repeated.
    """
    net = circle_network(circle_registry, circle)
    snap = inventory.where(
        (F.col("snapshot_date") == F.lit(day.replace("-", ""))) & (F.substring("ecgi", 4, 3) == F.lit(net["mnc"]))
    )
    return (
        decode(snap)
        .withColumnsRenamed({"latitude": "cell_lat", "longitude": "cell_long"})
        .select(*DIMENSION_COLUMNS)
    )


def all_circle_dimensions(inventory: DataFrame, circle_registry: DataFrame, day: str | None) -> DataFrame:
    """Decoded inventory of every registered circle, with ``circle_code`` and ``partition_date``.

    One pass over the snapshot(s): each row is assigned to the circles whose
    MNC it carries (the registry is a small, fixed dimension).
    """
    snap = inventory if day is None else inventory.where(F.col("snapshot_date") == F.lit(day.replace("-", "")))
    reg = F.broadcast(circle_registry.select("circle_code", "circle_slug", "mcc", "mnc"))
    joined = snap.join(reg, F.substring(snap["ecgi"], 4, 3) == reg["mnc"])
    out = decode(joined).withColumnsRenamed({"latitude": "cell_lat", "longitude": "cell_long"})
    pdate = F.concat_ws(
        "-", F.substring("snapshot_date", 1, 4), F.substring("snapshot_date", 5, 2), F.substring("snapshot_date", 7, 2)
    )
    return out.select("circle_code", "circle_slug", "mcc", "mnc", pdate.alias("partition_date"), *DIMENSION_COLUMNS)


def hourly_throughput(counters: DataFrame, days: str | Iterable[str] | None, qcis: Sequence[str] = ("QCI9",)) -> DataFrame:
    """Average downlink kbit/s per (day, hour, network element, cell number, ne_id).

    ``round(sum(kB) / sum(ms) * 8000, 2)``; groups with NULL or 0 are left out.
    """
    c = counters
    if days is not None:
        c = c.where(F.col("partition_date") == F.lit(days)) if isinstance(days, str) else c.where(
            F.col("partition_date").isin(list(days))
        )
    c = c.where(F.col("cnum").isNotNull() & F.col("qci").isin(list(qcis)))
    g = (
        c.withColumn("hour", F.substring("event_time", 12, 2))
        .groupBy(*THROUGHPUT_KEYS)
        .agg(F.sum("ipthruthpvodlbyte_kbytes").alias("kb"), F.sum("ipthruthpdltime_ms").alias("ms"))
    )
    kbps = F.round(F.try_divide(F.col("kb").cast("double"), F.col("ms")) * 8000, 2)
    return g.select(*THROUGHPUT_KEYS, kbps.alias("ipthruavg_kbps")).where(F.col("ipthruavg_kbps") > 0)


CELL_THROUGHPUT_COLUMNS = [
    "ne_name", "cnum", "partition_date", "hour", "ne_id", "ipthruavg_kbps",
    "end_cell_id", "sap_id", "service_centre", "jc_sapid", "state", "enb_id", "band",
    "cell_lat", "cell_long", "sectorName", "city",
]


def attach_inventory(throughput: DataFrame, dimension: DataFrame) -> DataFrame:
    """Label hourly throughput with inventory rows matching (ne_name, cnum) exactly.

    Unmatched groups are dropped; a group matching several rows repeats.
    """
    dim = dimension.select(
        "ne_name", "cnum", "end_cell_id", "sap_id", "service_centre", "jc_sapid", "state",
        "enb_id", "band", "cell_lat", "cell_long", "sectorName", "city",
    )
    return throughput.join(dim, ["ne_name", "cnum"]).select(*CELL_THROUGHPUT_COLUMNS)


def cell_throughput(
    counters: DataFrame, inventory: DataFrame, circle_registry: DataFrame, circle: str, day: str,
    qcis: Sequence[str] = ("QCI9",),
) -> DataFrame:
    """Hourly throughput of one day joined to the circle's decoded inventory."""
    net = circle_network(circle_registry, circle)
    dim = cell_dimension(inventory, circle_registry, circle, day)
    dim = dim.where(F.col("end_cell_id").startswith(F.lit(net["mcc"] + net["mnc"])))
    return attach_inventory(hourly_throughput(counters, day, qcis), dim)


def all_circle_throughput(counters: DataFrame, inventory: DataFrame, circle_registry: DataFrame, day: str | None,
                          qcis: Sequence[str] = ("QCI9",)) -> DataFrame:
    """``cell_throughput`` of every registered circle at once, with ``circle_code``.

    Counters carry no circle: each group is labelled through the inventory
    rows it matches on the same day.
    """
    dim = all_circle_dimensions(inventory, circle_registry, day).where(
        F.col("end_cell_id").startswith(F.concat(F.col("mcc"), F.col("mnc")))
    )
    dim = dim.select(
        "circle_code", "circle_slug", "partition_date", "ne_name", "cnum", "end_cell_id", "sap_id",
        "service_centre", "jc_sapid", "state", "enb_id", "band", "cell_lat", "cell_long", "sectorName", "city",
    )
    tp = hourly_throughput(counters, day, qcis)
    return tp.join(dim, ["partition_date", "ne_name", "cnum"]).select(
        "circle_code", "circle_slug", *CELL_THROUGHPUT_COLUMNS
    )


def low_throughput_hours(throughput: DataFrame, low: float = LOW_KBPS, high: float = HIGH_KBPS) -> DataFrame:
    """Cell-hours below the high limit, with 0/1 flags for both limits."""
    k = F.col("ipthruavg_kbps")
    return throughput.where(k < high).select(
        "end_cell_id", "ne_name", "cnum", "band", "sectorName", "partition_date", "hour", "ne_id",
        "ipthruavg_kbps",
        F.when(k < low, 1).otherwise(0).alias("below_1m"),
        F.lit(1).alias("below_2m"),
    )


def band_summary(throughput: DataFrame, low: float = LOW_KBPS) -> DataFrame:
    """Cell-hours, mean, extremes and low share of hourly throughput per circle, band and hour."""
    k = F.col("ipthruavg_kbps")
    return throughput.groupBy("circle_code", "band", "hour").agg(
        F.count(F.lit(1)).alias("cell_hours"),
        F.avg(k).alias("avg_kbps"),
        F.min(k).alias("min_kbps"),
        F.max(k).alias("max_kbps"),
        (F.count_if(k < low) / F.count(F.lit(1))).alias("low_share"),
    )


def throughput_quantiles(throughput: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of hourly throughput per band."""
    return throughput.groupBy("band").agg(
        F.count(F.lit(1)).alias("cell_hours"),
        F.percentile_approx("ipthruavg_kbps", [0.1, 0.5, 0.9], accuracy).alias("q"),
    ).select("band", "cell_hours", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def counter_match(throughput: DataFrame, dimensions: DataFrame) -> DataFrame:
    """Throughput groups per circle whose (ne_name, cnum) match that circle's inventory.

    A final row with a NULL circle counts groups that match no inventory row.
    """
    keys = dimensions.select("circle_code", "ne_name", "cnum").distinct()
    tp = throughput.select(*THROUGHPUT_KEYS)
    matched = tp.join(keys, ["ne_name", "cnum"])
    unmatched = tp.join(keys.select("ne_name", "cnum").distinct(), ["ne_name", "cnum"], "left_anti").withColumn(
        "circle_code", F.lit(None).cast("string")
    )
    both = matched.unionByName(unmatched)
    return both.groupBy("circle_code").agg(
        F.count(F.lit(1)).alias("groups"),
        F.count_distinct(F.struct("ne_name", "cnum")).alias("distinct_cells"),
    )


def cells_in_box(dimension: DataFrame, south: float, west: float, north: float, east: float) -> DataFrame:
    """Decoded cells inside an inclusive latitude/longitude box; unreadable coordinates are outside."""
    lat = decimal_number("cell_lat")
    lon = decimal_number("cell_long")
    return dimension.where(lat.between(south, north) & lon.between(west, east))


def _null_safe_differs(a, b):
    return ~a.eqNullSafe(b)


def change_log(inventory: DataFrame, old: str, new: str) -> DataFrame:
    """Cells added, removed or changed between two snapshots (``yyyyMMdd``), by exact ECGI."""
    cols = [c for c in INVENTORY_COLUMNS if c != "ecgi"]
    o = inventory.where(F.col("snapshot_date") == F.lit(old)).select(*INVENTORY_COLUMNS).distinct()
    n = inventory.where(F.col("snapshot_date") == F.lit(new)).select(*INVENTORY_COLUMNS).distinct()
    o = o.select("ecgi", F.struct(*cols).alias("o"), F.lit(True).alias("in_old"))
    n = n.select("ecgi", F.struct(*cols).alias("n"), F.lit(True).alias("in_new"))
    j = o.join(n, "ecgi", "full_outer")
    diff = F.array_compact(
        F.array(*[F.when(_null_safe_differs(F.col(f"o.{c}"), F.col(f"n.{c}")), F.lit(c)) for c in sorted(cols)])
    )
    change = (
        F.when(F.col("in_old").isNull(), "added")
        .when(F.col("in_new").isNull(), "removed")
        .when(F.size(diff) > 0, "changed")
    )
    empty = F.array().cast("array<string>")
    out = j.select(
        "ecgi",
        change.alias("change"),
        F.when(F.col("in_old").isNull() | F.col("in_new").isNull(), empty).otherwise(diff).alias("changed_columns"),
    )
    return out.where(F.col("change").isNotNull())


def dimension_history(inventory: DataFrame) -> DataFrame:
    """Versioned inventory: one row per run of identical values of a cell, with validity range.

    ``valid_to`` is the next snapshot after the run (where the cell changed or
    vanished), NULL if the run reaches the latest snapshot. Computed as a
    gaps-and-islands over the snapshot sequence, one window per cell.
    """
    rows = inventory.select(*INVENTORY_COLUMNS, "snapshot_date").distinct()
    snaps = rows.select("snapshot_date").distinct()
    w_all = Window.orderBy("snapshot_date")
    # The snapshot list is one row per day: a single-partition window over it is tiny.
    snaps = snaps.withColumns(
        {"snap_no": F.row_number().over(w_all), "next_snapshot": F.lead("snapshot_date").over(w_all)}
    )
    r = rows.join(F.broadcast(snaps), "snapshot_date")
    attrs = F.struct(*[c for c in INVENTORY_COLUMNS if c != "ecgi"])
    w = Window.partitionBy("ecgi").orderBy("snap_no")
    r = r.withColumn("attrs", attrs)
    starts = (
        F.lag("snap_no").over(w).isNull()
        | (F.lag("snap_no").over(w) != F.col("snap_no") - 1)
        | ~F.lag("attrs").over(w).eqNullSafe(F.col("attrs"))
    )
    r = r.withColumn("is_start", starts.cast("int"))
    r = r.withColumn("version", F.sum("is_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    out = r.groupBy("ecgi", "version").agg(
        F.min_by("attrs", "snap_no").alias("attrs"),
        F.min("snapshot_date").alias("valid_from"),
        F.max_by("next_snapshot", "snap_no").alias("valid_to"),
    )
    return out.select("ecgi", "attrs.*", "valid_from", "valid_to")


HISTORY_COLUMNS = [*INVENTORY_COLUMNS, "valid_from", "valid_to"]


def merge_snapshot(history: DataFrame | None, inventory: DataFrame, snapshot_date: str) -> DataFrame:
    """Merge one snapshot into a versioned cell dimension (slowly changing, type 2).

    Open versions whose cell is unchanged stay open; a changed or vanished
    cell has its open version closed at ``snapshot_date``; changed, new and
    returning cells open a version from ``snapshot_date``. Rows are compared
    on every column (NULL equal to NULL), after dropping repeated rows.
    """
    attrs = [c for c in INVENTORY_COLUMNS if c != "ecgi"]
    snap = (
        inventory.where(F.col("snapshot_date") == F.lit(snapshot_date))
        .select(*INVENTORY_COLUMNS)
        .distinct()
        .select("ecgi", F.struct(*attrs).alias("n_attrs"))
    )
    d = F.lit(snapshot_date)
    if history is None:
        return snap.select("ecgi", "n_attrs.*", d.alias("valid_from"), F.lit(None).cast("string").alias("valid_to"))
    closed = history.where(F.col("valid_to").isNotNull()).select(*HISTORY_COLUMNS)
    open_ = history.where(F.col("valid_to").isNull()).select(
        "ecgi", F.struct(*attrs).alias("o_attrs"), "valid_from", F.lit(True).alias("was_open")
    )
    j = open_.join(snap.withColumn("is_new", F.lit(True)), "ecgi", "full_outer")
    same = F.col("o_attrs").eqNullSafe(F.col("n_attrs"))
    kept = j.where(F.col("was_open") & F.col("is_new") & same).select(
        "ecgi", "o_attrs.*", "valid_from", F.lit(None).cast("string").alias("valid_to")
    )
    ended = j.where(F.col("was_open") & (F.col("is_new").isNull() | ~same)).select(
        "ecgi", "o_attrs.*", "valid_from", d.alias("valid_to")
    )
    opened = j.where(F.col("is_new") & (F.col("was_open").isNull() | ~same)).select(
        "ecgi", "n_attrs.*", d.alias("valid_from"), F.lit(None).cast("string").alias("valid_to")
    )
    return closed.unionByName(kept).unionByName(ended).unionByName(opened)


def throughput_with_versions(throughput: DataFrame, history: DataFrame) -> DataFrame:
    """Hourly throughput labelled with the inventory version valid on its day.

    ``history`` holds versioned inventory rows (``valid_from``/``valid_to`` as
    ``yyyyMMdd``). The join is an equi-join on the decoded (ne_name, cnum)
    with the validity range as a residual condition, so each throughput
    group only meets the few versions of its own cell.
    """
    dim = decode(history).select(
        "ecgi", "end_cell_id", "ne_name", "cnum", "band", "sectorName", "valid_from", "valid_to"
    )
    day = F.regexp_replace(throughput["partition_date"], "-", "")
    cond = (
        (throughput["ne_name"] == dim["ne_name"])
        & (throughput["cnum"] == dim["cnum"])
        & (day >= dim["valid_from"])
        & (dim["valid_to"].isNull() | (day < dim["valid_to"]))
    )
    j = throughput.join(dim, cond)
    return j.select(
        throughput["partition_date"], throughput["hour"], throughput["ne_name"], throughput["cnum"],
        throughput["ne_id"], throughput["ipthruavg_kbps"], dim["ecgi"], dim["end_cell_id"], dim["band"],
        dim["sectorName"], dim["valid_from"],
    )


def silent_cells(dimensions: DataFrame, sessions: DataFrame, hourly: DataFrame, counters: DataFrame) -> DataFrame:
    """Cells of each day's inventory without a session or counter that day, and when they were last active.

    ``dimensions`` are the decoded inventories of all circles and days. Sessions
    name a cell by its global id, counters by network element and cell number.
    """
    seen = [df.select("partition_date", "end_cell_id").where(F.col("end_cell_id").isNotNull()).distinct() for df in (sessions, hourly)]
    served = seen[0].union(seen[1]).distinct().withColumn("served", F.lit(True))
    counted = counters.select("partition_date", "ne_name", "cnum").distinct().withColumn("counted", F.lit(True))
    rows = dimensions.where(F.col("end_cell_id").isNotNull()).select("circle_code", "partition_date", "end_cell_id", "ne_name", "cnum")
    cells = rows.join(counted, ["partition_date", "ne_name", "cnum"], "left").groupBy("circle_code", "partition_date", "end_cell_id").agg(
        F.array_sort(F.collect_set("ne_name")).alias("ne_names"), F.count("counted").alias("counted")
    )
    cells = cells.join(served, ["partition_date", "end_cell_id"], "left")
    active = (F.col("counted") > 0) | F.col("served").isNotNull()
    earlier = Window.partitionBy("circle_code", "end_cell_id").orderBy("partition_date").rowsBetween(Window.unboundedPreceding, -1)
    dated = cells.select("*", active.alias("active"), F.max(F.when(active, F.col("partition_date"))).over(earlier).alias("last_active_day"))
    return dated.where(~F.col("active")).select("circle_code", F.col("partition_date").alias("day"), "end_cell_id", "ne_names", "last_active_day")
