"""Sessions and cells over time: how many sessions a cell serves at once, and how fast it was during each of them.

Both cut time into slots and put every session into the slots that it touches, so
what overlaps in time meets through an ordinary join or window on cell and slot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellscope.functions.text import event_seconds
from cellscope.operators.cells import LOW_KBPS

HOUR_US, PERIOD_S, SECOND_US = 3_600_000_000, 900, 1_000_000


def _slots(start: Column, end: Column, width: int) -> Column:
    """Numbers of the slots of ``width`` that the span from ``start`` to before ``end`` touches; none if it is empty."""
    slots = F.sequence(F.floor(start / width), F.floor((end - 1) / width))
    return F.when(end > start, slots)


def cell_peak_load(sessions: DataFrame) -> DataFrame:
    """The most sessions open at one moment per cell and UTC hour, when that was first, and seconds open.

    A session is open from its start to before its end; sessions without a cell, without
    an end, or that end before they start are left out, and re-delivered copies count once. A
    session counts in every hour that it touches, however long ago it began.
    """
    s = sessions.select("session_id", F.col("end_cell_id"), F.unix_micros("start_time").alias("a"), F.unix_micros("end_time").alias("b"))
    s = s.where(F.col("end_cell_id").isNotNull() & (F.col("b") > F.col("a"))).distinct()
    s = s.select("end_cell_id", "a", "b", F.explode(_slots(F.col("a"), F.col("b"), HOUR_US)).alias("hour"))
    opened, closed = F.greatest("a", F.col("hour") * HOUR_US), F.least("b", (F.col("hour") + 1) * HOUR_US)
    edges = F.array(F.struct(opened.alias("at"), F.lit(1).alias("change")), F.struct(closed.alias("at"), F.lit(-1).alias("change")))
    edges = s.select("end_cell_id", "hour", F.inline(edges))
    # Per moment first: sessions that end as others start do not overlap them.
    moments = edges.groupBy("end_cell_id", "hour", "at").agg(F.sum("change").alias("change"), F.sum(-F.col("at") * F.col("change")).alias("open_us"))
    now = F.sum("change").over(Window.partitionBy("end_cell_id", "hour").orderBy("at"))
    hours = moments.withColumn("open", now).groupBy("end_cell_id", "hour").agg(
        F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("peak"), F.sum("open_us").alias("open_us")
    )
    return hours.select(
        "end_cell_id",
        F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour_start"),
        F.col("peak.open").alias("peak_sessions"),
        F.timestamp_micros(-F.col("peak.before")).alias("peak_at"),
        (F.col("open_us") / SECOND_US).alias("open_s"),
    )


def period_rates(counters: DataFrame, dimensions: DataFrame, qcis: Sequence[str] = ("QCI9",)) -> DataFrame:
    """Downlink kbit/s of every global cell id and 15-minute period: ``end_cell_id, from_s, kbps``.

    ``dimensions`` are the decoded cells of all circles with their ``partition_date``.
    Periods without a rate above 0 are left out.
    """
    cells = dimensions.select("partition_date", "ne_name", "cnum", "end_cell_id").where(F.col("end_cell_id").isNotNull()).distinct()
    c = counters.where(F.col("cnum").isNotNull() & F.col("qci").isin(list(qcis))).withColumn("from_s", event_seconds("event_time"))
    sums = [F.sum(x).alias(n) for x, n in (("ipthruthpvodlbyte_kbytes", "kb"), ("ipthruthpdltime_ms", "ms"))]
    # Per counter name first, so that one row per period meets the inventory.
    c = c.where(F.col("from_s").isNotNull()).groupBy("partition_date", "ne_name", "cnum", "from_s").agg(*sums)
    totals = c.join(cells, ["partition_date", "ne_name", "cnum"]).groupBy("end_cell_id", "from_s").agg(F.sum("kb").alias("kb"), F.sum("ms").alias("ms"))
    return totals.select("end_cell_id", "from_s", (F.try_divide(F.col("kb").cast("double"), F.col("ms")) * 8000).alias("kbps")).where("kbps > 0")


def session_throughput(sessions: DataFrame, rates: DataFrame, slow: float = LOW_KBPS) -> DataFrame:
    """Throughput of the serving cell while each session lasted, from :func:`period_rates`.

    One row per session id: seconds covered by periods with a rate, their mean rate weighted by
    shared seconds (NULL without any), and the seconds at rates below ``slow``.
    """
    s = sessions.select("session_id", "imsi", "end_cell_id", F.unix_micros("start_time").alias("a"), F.unix_micros("end_time").alias("b")).dropDuplicates(["session_id"])
    width = PERIOD_S * SECOND_US
    located = s.where(F.col("end_cell_id").isNotNull() & (F.col("b") > F.col("a")))
    parts = located.select("session_id", "end_cell_id", "a", "b", F.explode(_slots(F.col("a"), F.col("b"), width)).alias("slot"))
    periods = rates.select("end_cell_id", "kbps", (F.col("from_s") * SECOND_US).alias("c"))
    periods = periods.select("*", F.explode(_slots(F.col("c"), F.col("c") + width, width)).alias("slot"))
    both = parts.join(periods, ["end_cell_id", "slot"])
    both = both.where(F.col("slot") == F.floor(F.greatest("a", "c") / width))  # a pair meets in each slot that both touch
    shared = (F.least(F.col("b"), F.col("c") + width) - F.greatest("a", "c")) / SECOND_US
    both = both.select("session_id", "kbps", shared.alias("shared")).where("shared > 0")
    met = both.groupBy("session_id").agg(
        F.sum("shared").alias("covered_s"),
        (F.sum(F.col("kbps") * F.col("shared")) / F.sum("shared")).alias("throughput_kbps"),
        F.sum(F.when(F.col("kbps") < slow, F.col("shared")).otherwise(0.0)).alias("slow_s"),
    )
    none = F.lit(0.0)
    return s.join(met, "session_id", "left").select(
        "session_id", "imsi", "end_cell_id", F.coalesce("covered_s", none).alias("covered_s"), "throughput_kbps", F.coalesce("slow_s", none).alias("slow_s")
    )
