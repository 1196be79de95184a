import os

import pyarrow as pa
import pyarrow.parquet as pq

from cellscope.operators import roaming
from cellscope.plans.feeds import Feeds
from cellscope.sources import schemas
from cellscope.streaming import jobs
from sqlcheck import rows


def _chunks(spark, df, n):
    """Split rows in arrival order into ``n`` pandas frames."""
    pdf = df.orderBy("received_at").toPandas()
    size = -(-len(pdf) // n)
    return [pdf.iloc[i * size:(i + 1) * size] for i in range(n)]


def _land(pdf, folder, i, schema):
    arrow_schema = pa.schema([(f.name, {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(),
                                        "double": pa.float64(), "timestamp": pa.timestamp("us", tz="UTC")}[
                                            f.dataType.simpleString()]) for f in schema.fields])
    pq.write_table(pa.Table.from_pandas(pdf, schema=arrow_schema, preserve_index=False), os.path.join(folder, f"part-{i:03d}.parquet"))


def _bag(df):
    return sorted(map(repr, rows(df.toPandas())))


def test_slot_stream_survives_restart_and_batch_sizes(spark, sf0001, scratch):
    ev = Feeds(spark, sf0001).roaming_lu_events
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    parts = _chunks(spark, ev, 4)
    for i in range(2):
        _land(parts[i], src, i, schemas.ROAMING_LU_EVENTS)
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    stream = jobs.read_feed_stream(spark, src, schemas.ROAMING_LU_EVENTS, max_files_per_trigger=1)
    jobs.roaming_slot_stream(stream, table, ckpt)
    for i in range(2, 4):
        _land(parts[i], src, i, schemas.ROAMING_LU_EVENTS)
    # Restart on the same checkpoint: only the new files are read.
    stream = jobs.read_feed_stream(spark, src, schemas.ROAMING_LU_EVENTS, max_files_per_trigger=1)
    jobs.roaming_slot_stream(stream, table, ckpt)
    assert _bag(jobs.current_slot_kpis(spark, table)) == _bag(roaming.slot_kpis(ev))


def test_alert_stream_revises_late_slots(spark, sf0001, scratch):
    ev = Feeds(spark, sf0001).roaming_lu_events
    src = os.path.join(scratch, "landing")
    os.makedirs(src)
    for i, part in enumerate(_chunks(spark, ev, 3)):
        _land(part, src, i, schemas.ROAMING_LU_EVENTS)
    stream = jobs.read_feed_stream(spark, src, schemas.ROAMING_LU_EVENTS, max_files_per_trigger=1)
    alerts = jobs.roaming_alert_stream(stream, os.path.join(scratch, "state"), os.path.join(scratch, "ckpt"))
    assert _bag(alerts.current()) == _bag(roaming.alerts_history(ev))


def test_throughput_and_usage_streams_equal_batch(spark, sf0001, scratch):
    from cellscope.operators import cells, usage

    f = Feeds(spark, sf0001)
    src = os.path.join(scratch, "counters")
    os.makedirs(src)
    pdf = f.cell_counters.toPandas()
    half = len(pdf) // 2
    _land(pdf.iloc[:half], src, 0, schemas.CELL_COUNTERS)
    _land(pdf.iloc[half:], src, 1, schemas.CELL_COUNTERS)
    stream = jobs.read_feed_stream(spark, src, schemas.CELL_COUNTERS, max_files_per_trigger=1)
    jobs.cell_throughput_stream(stream, os.path.join(scratch, "tp"), os.path.join(scratch, "tp_ckpt"))
    assert _bag(jobs.current_cell_throughput(spark, os.path.join(scratch, "tp"))) == _bag(
        cells.hourly_throughput(f.cell_counters, None))

    src = os.path.join(scratch, "sessions")
    os.makedirs(src)
    pdf = f.radio_sessions.toPandas()
    _land(pdf.iloc[: len(pdf) // 3], src, 0, schemas.RADIO_SESSIONS)
    _land(pdf.iloc[len(pdf) // 3:], src, 1, schemas.RADIO_SESSIONS)
    stream = jobs.read_feed_stream(spark, src, schemas.RADIO_SESSIONS, max_files_per_trigger=1)
    jobs.session_usage_stream(stream, f.iot_registry, f.circle_registry, os.path.join(scratch, "u"),
                              os.path.join(scratch, "u_ckpt"))
    expected = usage.device_usage(f.radio_sessions, f.iot_registry, f.circle_registry, None)
    assert _bag(jobs.current_device_usage(spark, os.path.join(scratch, "u"))) == _bag(expected)


def test_table_of_many_batches_keeps_one_generation_to_read(spark, scratch):
    from cellscope.sources import sinks

    schema = schemas.DEVICE_USAGE
    keys = ["imsi", "circle_lsr", "day"]
    for batch in [*range(6), 4, 5]:  # the last two are repeated
        rows = spark.createDataFrame([(batch % 4, batch, "AA", "2026-05-11")], schema)
        sinks.upsert_batch(rows, scratch, batch, schema, keys, every=2)
    got = sinks.read_upserted(spark, scratch, schema, keys)
    assert sorted((r.imsi, r.total_usage_bytes) for r in got.collect()) == [(0, 4), (1, 5), (2, 2), (3, 3)]
    assert all("generation=2" in f for f in got.inputFiles() if "_scope" not in f)
