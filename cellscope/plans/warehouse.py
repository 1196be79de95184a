"""All days of a network in one run, from its stores: tables per step and a report per circle and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import cells as cell_ops
from cellscope.operators.experience import ENV_ORDER
from cellscope.plans.experience import network_experience_summary
from cellscope.plans.feeds import Feeds
from cellscope.plans.roaming import roaming_alerts_backfill
from cellscope.plans.usage import all_days_usage
from cellscope.session import table_dir
from cellscope.sources import sinks
from cellscope.sources.stores import Stores

REPORT = ["iot_devices", "iot_bytes", "cell_hours", "subscribers", "hsi_sec", "bad_hsi_sec", "bad_coverage_sec", "bad_voice_sec"]


def network_run(spark: SparkSession, stores: str | Stores) -> DataFrame:
    """Run every day's jobs, write their tables, and count what they found per circle and day.

    Writes device usage, cell throughput, the experience summary and the roaming
    alert history; a re-run replaces their days. Every registered circle has a
    row for every load day, with zeros where there is nothing.
    """
    f = Feeds(spark, stores)
    feeds = [f.radio_sessions, f.cell_counters, f.hourly_sessions]
    days = feeds[0].select("partition_date").union(feeds[1].select("partition_date")).union(feeds[2].select("partition_date"))
    days = days.distinct().where(F.col("partition_date").isNotNull()).select(F.col("partition_date").alias("day")).checkpoint()
    circles = f.circle_registry.select("circle_code", "circle_slug").distinct()
    grid = days.withColumn("circle", F.explode(F.array(*[F.struct(F.lit(r[0]).alias("code"), F.lit(r[1]).alias("slug")) for r in circles.collect()])))
    grid = grid.select(F.col("circle.code").alias("circle_code"), F.col("circle.slug").alias("circle"), "day")

    def written(df: DataFrame, name: str, circle: str, day: str) -> DataFrame:
        """Write one step's rows by day and circle, and return them as read back."""
        covered = grid.select(F.col("circle_code").alias(circle), F.col("day").alias(day))
        table = table_dir(spark, name, stores)
        version, attempt = sinks.publish(df, table, [day, circle], scope=sinks.with_known_scope(covered, table))
        return sinks.read_written(spark, table, df.schema, version, attempt)

    usage = written(all_days_usage(spark, stores), "all_device_usage", "circle_lsr", "day")
    speeds = cell_ops.all_circle_throughput(f.cell_counters, f.cell_inventory, f.circle_registry, None)
    speeds = written(speeds, "all_cell_throughput", "circle_code", "partition_date")
    people = network_experience_summary(spark, stores)
    roaming_alerts_backfill(spark, stores)

    over = lambda name: F.sum(sum((F.col(f"{e}_{name}") for e in ENV_ORDER[1:]), F.col(f"{ENV_ORDER[0]}_{name}")))
    parts = [
        usage.groupBy(F.col("circle_lsr").alias("circle_code"), "day").agg(F.count("*").alias("iot_devices"), F.sum("total_usage_bytes").alias("iot_bytes")),
        speeds.groupBy("circle_code", F.col("partition_date").alias("day")).agg(F.count("*").alias("cell_hours")),
        people.groupBy("circle", F.col("partition_date").alias("day")).agg(
            F.count("*").alias("subscribers"), over("hsi_sec").alias("hsi_sec"), over("bad_hsi_1M_sec").alias("bad_hsi_sec"),
            over("bad_coverage_sec").alias("bad_coverage_sec"), over("bad_voice_sec").alias("bad_voice_sec"),
        ),
    ]
    out = grid.join(parts[0], ["circle_code", "day"], "left").join(parts[1], ["circle_code", "day"], "left").join(parts[2], ["circle", "day"], "left")
    return out.fillna(0, REPORT).select("circle_code", "day", *REPORT)
