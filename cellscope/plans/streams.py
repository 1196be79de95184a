"""Streaming jobs run over a feed folder until the files present are processed.

Each job keeps its checkpoint and result table below the shared folder, keyed
by the source folder, so running it again resumes from its checkpoint: files
already processed are not read again and the result stays the same.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from cellscope.plans.feeds import Feeds
from cellscope.session import output_dir
from cellscope.sources import schemas
from cellscope.sources.tables import table_path
from cellscope.streaming import jobs


def _home(spark: SparkSession, name: str, source: str) -> str:
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    return output_dir(spark, "streams", name, key)


def _feed(spark: SparkSession, data_dir: str, name: str, max_files: int | None) -> DataFrame:
    """A feed as a stream: its folder of part files, or the file of that name that ``data_dir`` holds.

    Spark streams folders only, so a one-file feed is picked by name.
    """
    path, schema = table_path(data_dir, name), schemas.TABLES[name]
    files = spark.read.schema(schema).parquet(path).inputFiles()
    if any(f.rstrip("/").endswith(f"/{name}.parquet") for f in files):
        return jobs.read_feed_stream(spark, data_dir, schema, f"{name}.parquet", max_files)
    return jobs.read_feed_stream(spark, path, schema, None, max_files)


def roaming_slot_stream(spark: SparkSession, data_dir: str, home: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-partner slot KPIs from the roaming events stream; returns the current table."""
    home = home or _home(spark, "roaming_slot_kpis", data_dir)
    events = _feed(spark, data_dir, "roaming_lu_events", max_files_per_trigger)
    jobs.roaming_slot_stream(events, f"{home}/table", f"{home}/checkpoint")
    return jobs.current_slot_kpis(spark, f"{home}/table")


def roaming_alert_stream(spark: SparkSession, data_dir: str, home: str | None = None,
                         max_files_per_trigger: int | None = None, min_attempts: int = 50) -> DataFrame:
    """Live roaming alerts from the events stream, every slot closed at the end; returns the current alerts."""
    home = home or _home(spark, "roaming_alerts", data_dir)
    events = _feed(spark, data_dir, "roaming_lu_events", max_files_per_trigger)
    stream = jobs.roaming_alert_stream(events, f"{home}/state", f"{home}/checkpoint", min_attempts)
    return stream.current()


def cell_throughput_stream(spark: SparkSession, data_dir: str, home: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly cell throughput from the counters stream; returns the current table."""
    home = home or _home(spark, "cell_throughput", data_dir)
    counters = _feed(spark, data_dir, "cell_counters", max_files_per_trigger)
    jobs.cell_throughput_stream(counters, f"{home}/table", f"{home}/checkpoint")
    return jobs.current_cell_throughput(spark, f"{home}/table")


def session_usage_stream(spark: SparkSession, data_dir: str, home: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Registered devices' daily usage from the sessions stream; returns the current table."""
    home = home or _home(spark, "device_usage", data_dir)
    f = Feeds(spark, data_dir)
    sessions = _feed(spark, data_dir, "radio_sessions", max_files_per_trigger)
    jobs.session_usage_stream(sessions, f.iot_registry, f.circle_registry, f"{home}/table", f"{home}/checkpoint")
    return jobs.current_device_usage(spark, f"{home}/table")
