"""Where subscribers are and when: distances to serving cells, active hours, travel.

Every per-subscriber aggregate here first reduces rows to a bounded key
(an hour of the day, a circle) with partial aggregation and only then
collects, so a subscriber holding a large share of all sessions never
gathers its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions import cells as fc
from cellscope.functions.geo import haversine_m
from cellscope.functions.hours import SIGNATURE_MAX_HOUR, hour_span
from cellscope.functions.text import decimal_number
from cellscope.functions.time import utc_day, utc_hour
from cellscope.operators.usage import session_bytes


def inventory_locations(inventory: DataFrame) -> DataFrame:
    """Distinct (snapshot, global cell id, latitude, longitude) with coordinates as numbers."""
    return inventory.select(
        "snapshot_date",
        fc.end_cell_id("ecgi", "cell_id").alias("end_cell_id"),
        decimal_number("latitude").alias("cell_lat"),
        decimal_number("longitude").alias("cell_lon"),
    ).distinct()


def session_cell_distance(sessions: DataFrame, inventory: DataFrame) -> DataFrame:
    """Metres from where each session ended to its serving cell in the same day's snapshot.

    Sessions without a matching cell keep one row with a NULL distance.
    """
    cells = inventory_locations(inventory)
    s = sessions.select(
        "session_id", "partition_date", "end_cell_id", "end_latitude", "end_longitude",
        F.regexp_replace("partition_date", "-", "").alias("snapshot_date"),
    )
    j = s.join(cells, ["snapshot_date", "end_cell_id"], "left")
    return j.select(
        "session_id", "partition_date", "end_cell_id",
        haversine_m("end_latitude", "end_longitude", "cell_lat", "cell_lon").alias("distance_m"),
    )


def activity_hour_spans(sessions: DataFrame) -> DataFrame:
    """Each session's UTC clock hours from start to end ([] across midnight)."""
    first, last = utc_hour("start_time"), utc_hour("end_time")
    return sessions.select(
        "session_id", "imsi", "partition_date",
        first.alias("first_hour"), last.alias("last_hour"),
        hour_span(first, last).alias("hours"),
    )


def merge_active_hours(spans: DataFrame) -> DataFrame:
    """Sorted distinct active hours per subscriber and day ([] when none).

    Hours are exploded and de-duplicated per (subscriber, day, hour) first, so
    the final collect holds at most 24 values per group.
    """
    h = spans.where(F.col("imsi").isNotNull()).select(
        "imsi", "partition_date", F.explode_outer("hours").alias("h")
    )
    per_hour = h.groupBy("imsi", "partition_date", "h").agg(F.count(F.lit(1)).alias("_n"))
    return per_hour.groupBy("imsi", "partition_date").agg(F.array_sort(F.collect_list("h")).alias("hours"))


def hour_signatures(hourly: DataFrame) -> DataFrame:
    """Letters of each subscriber-day's sorted row hours, duplicates kept (0 = A).

    Rows are counted per hour first; the signature repeats each letter by its
    count. NULL if any hour is not an integer from 0 to 25.
    """
    h = F.col("hour").try_cast("int")
    valid = h.isNotNull() & (h >= 0) & (h <= SIGNATURE_MAX_HOUR)
    rows = hourly.where(F.col("imsi").isNotNull()).select(
        "imsi", "partition_date", F.when(valid, h).alias("h"), valid.alias("ok")
    )
    per_hour = rows.groupBy("imsi", "partition_date", "h", "ok").agg(F.count(F.lit(1)).alias("n"))
    per_sub = per_hour.groupBy("imsi", "partition_date").agg(
        F.array_sort(F.collect_list(F.when(F.col("ok"), F.struct("h", "n")))).alias("hn"),
        F.bool_and("ok").alias("all_ok"),
    )
    letters = F.array_join(F.transform("hn", lambda x: F.repeat(F.chr(F.lit(65) + x["h"]), x["n"])), "")
    return per_sub.select("imsi", "partition_date", F.when(F.col("all_ok"), letters).alias("signature"))


def with_home_circle(sessions: DataFrame, circle_registry: DataFrame) -> DataFrame:
    """Add ``home_circle``: the registered circle whose MCC and MNC start the IMSI (NULL if none).

    The registry is a fixed, small dimension, so it is broadcast.
    """
    reg = F.broadcast(
        circle_registry.select(
            F.col("circle_code").alias("home_circle"),
            F.concat(F.col("mcc"), F.col("mnc")).alias("home_prefix"),
        )
    )
    s = sessions.withColumn("home_prefix", F.substring(F.col("imsi").cast("string"), 1, 6))
    return s.join(reg, "home_prefix", "left").drop("home_prefix")


def travelling_subscribers(sessions: DataFrame, circle_registry: DataFrame) -> DataFrame:
    """Subscriber-days with sessions outside the home circle, the circles visited and counts."""
    s = with_home_circle(sessions.where(F.col("imsi").isNotNull()), circle_registry)
    away = ~F.col("circle").eqNullSafe(F.col("home_circle"))
    out = s.groupBy("imsi", "partition_date").agg(
        F.max("home_circle").alias("home_circle"),
        F.array_sort(F.collect_set(F.when(away, F.col("circle")))).alias("visited"),
        F.count_if(away).alias("away_sessions"),
        F.count(F.lit(1)).alias("sessions"),
    )
    return out.where(F.col("away_sessions") > 0)


def home_vs_visited_usage(sessions: DataFrame, circle_registry: DataFrame) -> DataFrame:
    """Bytes per home circle and day, split into traffic at home and away."""
    usable = sessions.where(
        F.col("imsi").isNotNull()
        & F.col("s1_u_upload_data_volume").isNotNull()
        & F.col("s1_u_download_data_volume").isNotNull()
    )
    s = with_home_circle(usable, circle_registry)
    at_home = F.col("circle").eqNullSafe(F.col("home_circle"))
    return s.groupBy("home_circle", "partition_date").agg(
        F.coalesce(F.sum(F.when(at_home, session_bytes())), F.lit(0).cast("long")).alias("home_bytes"),
        F.coalesce(F.sum(F.when(~at_home, session_bytes())), F.lit(0).cast("long")).alias("away_bytes"),
        F.count_distinct("imsi").alias("subscribers"),
        F.count_distinct(F.when(~at_home, F.col("imsi"))).alias("travellers"),
    )


def cell_movement_flows(sessions: DataFrame) -> DataFrame:
    """Moves between cells per UTC day: how many, by whom, how fast, and their share of all moves leaving a cell.

    A move is a session in another cell than the same subscriber's session before
    it on that day; sessions without a subscriber or cell are skipped, and
    re-delivered copies count once. Days are worked through hour by hour and the hours
    then joined end to end, so a subscriber with a large share of all sessions is spread over tasks.
    """
    s = sessions.select("session_id", "imsi", "start_time", "end_cell_id").where(F.col("imsi").isNotNull() & F.col("end_cell_id").isNotNull())
    # One shuffle serves both steps within the hour. Copies of a session follow each other there, in the same cell, so they add no moves.
    s = s.repartition("imsi", utc_day("start_time"), utc_hour("start_time"))
    stop = F.struct("start_time", "session_id", F.col("end_cell_id").alias("cell"))
    s = s.select("imsi", utc_day("start_time").alias("day"), utc_hour("start_time").alias("hour"), stop.alias("stop"))
    inside = s.select("day", "imsi", F.lag("stop").over(Window.partitionBy("imsi", "day", "hour").orderBy("stop")).alias("a"), F.col("stop").alias("b"))
    hours = s.groupBy("imsi", "day", "hour").agg(F.min("stop").alias("b"), F.max("stop").alias("last"))
    between = hours.select("day", "imsi", F.lag("last").over(Window.partitionBy("imsi", "day").orderBy("hour")).alias("a"), "b")
    steps = inside.unionByName(between).select(
        "day", "imsi", F.col("a.cell").alias("from_cell"), F.col("b.cell").alias("to_cell"),
        (F.unix_micros("b.start_time") - F.unix_micros("a.start_time")).alias("gap_us"),
    )
    # Per subscriber first, so that counting subscribers needs no second copy of the moves.
    own = steps.where(F.col("from_cell") != F.col("to_cell")).groupBy("day", "from_cell", "to_cell", "imsi").agg(F.count("*").alias("n"), F.sum("gap_us").alias("gap_us"))
    flows = own.groupBy("day", "from_cell", "to_cell").agg(
        F.sum("n").alias("moves"), F.count("*").alias("subscribers"), (F.sum("gap_us") / F.sum("n") / 1_000_000).alias("mean_gap_s")
    )
    return flows.withColumn("out_share", F.col("moves") / F.sum("moves").over(Window.partitionBy("day", "from_cell")))


def subscriber_journeys(sessions: DataFrame) -> DataFrame:
    """Distance travelled and changes of cell and circle per subscriber and UTC day.

    Sessions are ordered by start time, then id; re-delivered copies count once.
    Sessions without a cell, or without a usable position, are skipped where
    cells or positions are compared. Days are worked through hour by hour and
    the hours then joined end to end, so a subscriber with a large share of all
    sessions is spread over tasks.
    """
    lat, lon = F.col("end_latitude"), F.col("end_longitude")
    located = lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0))
    s = sessions.where(F.col("imsi").isNotNull()).select(
        "imsi", "start_time", "session_id", "circle", F.col("end_cell_id").alias("cell"), F.when(located, F.struct(lat.alias("lat"), lon.alias("lon"))).alias("place")
    ).distinct()
    s = s.withColumns({"day": utc_day("start_time"), "hour": utc_hour("start_time"), "at": F.struct("start_time", "session_id")})
    tracked = ("circle", "cell", "place")

    def changes(last: dict, first: dict) -> list:
        """Circle change, cell change and distance between what came last and what comes first after it."""
        moved = [F.coalesce(last[c] != first[c], F.lit(False)).cast("long") for c in ("circle", "cell")]
        a, b = last["place"], first["place"]
        return [*moved, F.coalesce(haversine_m(a["lat"], a["lon"], b["lat"], b["lon"]), F.lit(0.0))]

    measures = ("circle_changes", "cell_changes", "distance_m")
    order = Window.partitionBy("imsi", "day", "hour").orderBy("start_time", "session_id").rowsBetween(Window.unboundedPreceding, -1)
    steps = s.select("*", *[F.last(c, ignorenulls=True).over(order).alias(f"last_{c}") for c in tracked])
    inside = changes({c: F.col(f"last_{c}") for c in tracked}, {c: F.col(c) for c in tracked})
    steps = steps.withColumns(dict(zip(measures, inside)))
    known = {c: F.when(F.col(c).isNotNull(), F.col("at")) for c in tracked}
    hours = steps.groupBy("imsi", "day", "hour").agg(
        F.count("*").alias("sessions"),
        *[F.sum(m).alias(m) for m in measures],
        *[F.min_by(c, known[c]).alias(f"first_{c}") for c in tracked],
        *[F.max_by(c, known[c]).alias(f"last_{c}") for c in tracked],
    )
    earlier = Window.partitionBy("imsi", "day").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("*", *[F.last(f"last_{c}", ignorenulls=True).over(earlier).alias(f"before_{c}") for c in tracked])
    between = changes({c: F.col(f"before_{c}") for c in tracked}, {c: F.col(f"first_{c}") for c in tracked})
    return hours.groupBy("imsi", "day").agg(
        F.sum("sessions").alias("sessions"),
        F.min_by("first_circle", "hour").alias("first_circle"),
        F.max_by("last_circle", "hour").alias("last_circle"),
        *[F.sum(F.col(m) + b).alias(m) for m, b in zip(measures, between)],
    )
