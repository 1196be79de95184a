"""Structured Streaming versions of the incremental jobs.

Every stream reads a feed folder as files arrive, with the feed's declared
schema, keeps its progress (and aggregation state) in a checkpoint folder,
and upserts its results into a versioned table (see
:mod:`cellscope.sources.sinks`): micro-batch ``n`` writes version ``n``; a
retried batch writes another attempt of the same version, which counts once,
so a restart neither loses nor double-counts rows. Tables are copied into a new
generation of folders every so many batches, so a read lists a bounded number of
them (see :func:`cellscope.sources.sinks.upsert_batch`).

Aggregating streams keep no watermark by default, because late rows (hours
late, or delivered in a later partition) must still count in their own slot
or day. Their state holds one small row per key (partner and slot, cell and
hour, device and day). The slot stream takes a ``watermark`` that evicts
closed slots when very late data may be dropped; the cell-hour and
device-day keys carry load days rather than event times, so their state is
bounded by the number of cells and devices per retained day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.functions.time import as_timestamp, date_of_seconds, slot_start
from cellscope.operators import cells as cell_ops
from cellscope.operators import roaming as roam
from cellscope.operators import usage as usage_ops
from cellscope.sources import schemas, sinks

SLOT_KPI_SCHEMA = T.StructType(
    [T.StructField("plmn_operator", T.StringType()), T.StructField("slot15", T.TimestampType())]
    + [T.StructField(c, T.LongType()) for c in roam.COUNT_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in roam.RATE_COLUMNS]
)

ALERT_SCHEMA = T.StructType(
    SLOT_KPI_SCHEMA.fields
    + [T.StructField(c, T.LongType() if "attempts" in c else T.DoubleType()) for c in roam.HISTORY_COLUMNS]
    + [T.StructField(c, T.StringType()) for c in roam.FLAG_COLUMNS]
)

THROUGHPUT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in cell_ops.THROUGHPUT_KEYS]
    + [T.StructField("ipthruavg_kbps", T.DoubleType()), T.StructField(sinks.TOMBSTONE, T.BooleanType())]
)


def read_feed_stream(spark: SparkSession, source_dir: str, schema, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a feed folder (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob is not None:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def _run(df: DataFrame, handler, checkpoint: str, mode: str = "update", available_now: bool = True, trigger=None):
    writer = df.writeStream.outputMode(mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger is not None:
        writer = writer.trigger(processingTime=trigger)
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


# ---------------------------------------------------------------------------
# roaming slot KPIs


def roaming_slot_stream(events: DataFrame, table: str, checkpoint: str, watermark: str | None = None,
                        available_now: bool = True):
    """Per-partner slot counts and success rates kept current in a versioned table keyed by (partner, slot)."""
    e = roam.usable_events(events).withColumn("slot15", as_timestamp(slot_start("t", roam.SLOT_SECONDS)))
    if watermark is not None:
        # The slot is part of the key, so the watermark also evicts closed slots from the state.
        e = e.withWatermark("slot15", watermark)
    counts = e.groupBy("plmn_operator", "slot15").agg(*roam._count_aggregates())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = roam.with_rates(batch).select(
            "plmn_operator", "slot15", *roam.COUNT_COLUMNS, *roam.RATE_COLUMNS
        )
        sinks.upsert_batch(rows, table, batch_id, SLOT_KPI_SCHEMA, ["plmn_operator", "slot15"])

    return _run(counts, upsert, checkpoint, available_now=available_now)


def current_slot_kpis(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_upserted(spark, table, SLOT_KPI_SCHEMA, ["plmn_operator", "slot15"])


# ---------------------------------------------------------------------------
# hourly cell throughput


def cell_throughput_stream(counters: DataFrame, table: str, checkpoint: str, qcis: Sequence[str] = ("QCI9",),
                           available_now: bool = True):
    """Hourly cell throughput kept current; a cell-hour whose throughput turns 0 or NULL is removed."""
    c = counters.where(F.col("cnum").isNotNull() & F.col("qci").isin(list(qcis))).withColumn(
        "hour", F.substring("event_time", 12, 2)
    )
    sums = c.groupBy(*cell_ops.THROUGHPUT_KEYS).agg(
        F.sum("ipthruthpvodlbyte_kbytes").alias("kb"), F.sum("ipthruthpdltime_ms").alias("ms")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        kbps = F.round(F.try_divide(F.col("kb").cast("double"), F.col("ms")) * 8000, 2)
        rows = batch.select(*cell_ops.THROUGHPUT_KEYS, kbps.alias("ipthruavg_kbps")).withColumn(
            sinks.TOMBSTONE, ~F.coalesce(F.col("ipthruavg_kbps") > 0, F.lit(False))
        )
        sinks.upsert_batch(rows, table, batch_id, THROUGHPUT_SCHEMA, cell_ops.THROUGHPUT_KEYS)

    return _run(sums, upsert, checkpoint, available_now=available_now)


def current_cell_throughput(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_upserted(spark, table, THROUGHPUT_SCHEMA, cell_ops.THROUGHPUT_KEYS)


# ---------------------------------------------------------------------------
# IoT daily usage


def session_usage_stream(sessions: DataFrame, registry: DataFrame, circle_registry: DataFrame, table: str,
                         checkpoint: str, available_now: bool = True):
    """Registered devices' daily usage per circle, kept current in a table keyed by (imsi, circle, day).

    Sessions meet the (static) registry before aggregating, so the stream's
    state holds registered devices only.
    """
    s = usage_ops.usable_sessions(usage_ops.select_circles(sessions, circle_registry, None))
    devices = usage_ops.registry_devices(registry)
    joined = s.join(devices, "imsi")
    sums = joined.groupBy("imsi", "circle", "partition_date").agg(
        F.sum(usage_ops.session_bytes() * F.col("listings")).alias("total_usage_bytes")
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "imsi", "total_usage_bytes", F.col("circle").alias("circle_lsr"), F.col("partition_date").alias("day")
        )
        sinks.upsert_batch(rows, table, batch_id, schemas.DEVICE_USAGE, ["imsi", "circle_lsr", "day"])

    return _run(sums, upsert, checkpoint, available_now=available_now)


def current_device_usage(spark: SparkSession, table: str) -> DataFrame:
    return sinks.read_upserted(spark, table, schemas.DEVICE_USAGE, ["imsi", "circle_lsr", "day"])


# ---------------------------------------------------------------------------
# live roaming alerts

LANDING_SCHEMA = T.StructType(
    [T.StructField("plmn_operator", T.StringType()), T.StructField("slot", T.LongType()),
     T.StructField("edge", T.BooleanType())]
    + [T.StructField(c, T.LongType()) for c in roam.COUNT_COLUMNS]
    + [T.StructField("max_t", T.LongType()), T.StructField("partition_date", T.StringType())]
)
SLOT_LOG_SCHEMA = T.StructType([T.StructField("eval", T.LongType())])
PROGRESS_SCHEMA = T.StructType([T.StructField("max_t", T.LongType())])


def _affected_slots(base: DataFrame) -> DataFrame:
    """Evaluation slots whose look-back window holds any row of a slot base."""
    steps = roam.LOOKBACK_SECONDS // roam.SLOT_SECONDS
    fanned = (
        base.select("partition_date", "slot", "edge")
        .distinct()
        .withColumn("j", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .where((F.col("j") < steps) | ~F.col("edge"))
        .withColumn("eval", F.col("slot") + F.col("j") * roam.SLOT_SECONDS)
    )
    eval_day = date_of_seconds("eval")
    prev_day = F.date_sub(F.to_date(eval_day), 1).cast("string")
    return fanned.where((F.col("partition_date") == eval_day) | (F.col("partition_date") == prev_day)).select(
        "eval"
    ).distinct()


class AlertStream:
    """Live roaming alerts that are revised when late events arrive.

    Folders below ``root``: ``landing`` (per-slot counts of the usable
    events, one version per micro-batch; counts are additive, so the raw
    events are never kept), ``slots`` (evaluation slots touched per batch),
    ``progress`` (latest event time per batch) and ``alerts`` (the versioned
    alert table, scoped by slot). A slot is evaluated once the stream's
    latest event time has passed its end; a later batch touching it
    evaluates it again from every event landed so far. :meth:`close` treats
    the input as complete and evaluates the slots still open, and no others.
    """

    def __init__(self, spark: SparkSession, root: str, min_attempts: int = 50):
        self.spark = spark
        self.root = root.rstrip("/")
        self.min_attempts = min_attempts

    def _read(self, name: str, schema) -> DataFrame:
        """Every batch's rows of one of the stream's logs, with their ``version``."""
        return sinks.read_log(self.spark, f"{self.root}/{name}", schema)

    def _log(self, name: str, df: DataFrame, version: int, partition_by=()) -> None:
        sinks.write_version(df, f"{self.root}/{name}", version, None, [], partition_by=partition_by)

    def _evaluate(self, slots: DataFrame, version: int) -> None:
        """Recompute the alerts of ``slots`` (column ``eval``) from all landed events."""
        slots = slots.checkpoint()
        days = slots.select(date_of_seconds("eval").alias("d")).distinct()
        needed = days.select("d").union(days.select(F.date_sub(F.to_date("d"), 1).cast("string"))).distinct()
        landed = self._read("landing", LANDING_SCHEMA).join(
            F.broadcast(needed.withColumnRenamed("d", "partition_date")), "partition_date", "left_semi"
        )
        alerts = roam.alerts_history(None, eval_slots=slots, min_attempts=self.min_attempts, base=landed)
        scope = slots.select(as_timestamp("eval").alias("slot15"))
        sinks.write_version(alerts, f"{self.root}/alerts", version, scope, ["slot15"])

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = 2 * batch_id
        self._log("landing", roam.slot_base(batch), version, partition_by=["partition_date"])
        landed_now = self._read("landing", LANDING_SCHEMA).where(F.col(sinks.VERSION) == version)
        self._log("slots", _affected_slots(landed_now), version)
        self._log("progress", landed_now.agg(F.max("max_t").alias("max_t")), version)
        progress = self._read("progress", PROGRESS_SCHEMA)
        now = progress.agg(F.max("max_t")).first()[0]
        before = progress.where(F.col(sinks.VERSION) < version).agg(F.max("max_t")).first()[0]
        if now is None:
            return
        end = F.col("eval") + roam.SLOT_SECONDS
        log = self._read("slots", SLOT_LOG_SCHEMA)
        touched_now = F.col(sinks.VERSION) == version
        newly_closed = end > F.lit(before if before is not None else -(2**62))
        due = log.where((end <= F.lit(now)) & (touched_now | newly_closed)).select("eval").distinct()
        self._evaluate(due, version)

    def close(self, version: int) -> None:
        """Evaluate the slots that no batch has closed yet (the input is complete). ``version`` must be odd."""
        now = self._read("progress", PROGRESS_SCHEMA).agg(F.max("max_t")).first()[0]
        still_open = F.col("eval") + roam.SLOT_SECONDS > F.lit(now if now is not None else -(2**62))
        self._evaluate(self._read("slots", SLOT_LOG_SCHEMA).where(still_open).select("eval").distinct(), version)

    def current(self) -> DataFrame:
        return sinks.read_current(self.spark, f"{self.root}/alerts", ALERT_SCHEMA, ["slot15"])


def roaming_alert_stream(events: DataFrame, root: str, checkpoint: str, min_attempts: int = 50,
                         available_now: bool = True) -> AlertStream:
    """Run the live alert stream; with ``available_now`` process what has arrived, then close all slots."""
    stream = AlertStream(events.sparkSession, root, min_attempts)
    batches: list[int] = []

    def handler(batch: DataFrame, batch_id: int) -> None:
        batches.append(batch_id)
        stream.process(batch, batch_id)

    _run(events, handler, checkpoint, mode="append", available_now=available_now)
    if available_now:
        last = max(batches) if batches else _last_version(stream)
        stream.close(2 * last + 1)
    return stream


def _last_version(stream: AlertStream) -> int:
    try:
        v = stream._read("progress", PROGRESS_SCHEMA).agg(F.max(sinks.VERSION)).first()[0]
    except AnalysisException:
        v = None
    return 0 if v is None else int(v) // 2
