"""The daily run: every job of one load day, in order, writing its tables.

1. IoT usage (merged so a re-run replaces the day) and the circle report;
2. decoded cell dimension and hourly cell throughput of every circle;
3. the experience summary and most-used cells of every subscriber;
4. the roaming alert history of the day.

Every table is written partitioned by day (and circle where it has one) as a
versioned table, so a re-run replaces the day's partitions without deleting
files; later steps read the current version back. Returns one row per step with its table and row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.operators import cells as cell_ops
from cellscope.operators import experience as exp_ops
from cellscope.operators import roaming as roam_ops
from cellscope.operators import usage as usage_ops
from cellscope.plans.feeds import Feeds, latest_day
from cellscope.session import table_dir
from cellscope.sources import sinks


def daily_network_run(spark: SparkSession, data_dir: str, day: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Run a day's jobs in order and write their tables; returns the step log."""
    f = Feeds(spark, data_dir)
    day = day or latest_day(f.radio_sessions)
    root = out_dir or table_dir(spark, "daily", data_dir)
    log = []

    schemas = {}

    def read_back(name: str, parts: list[str]) -> DataFrame:
        """The current rows of a table written by this run (latest version per partition)."""
        return sinks.read_current(spark, f"{root}/{name}", schemas[name], parts)

    def covered(parts: list[str]) -> DataFrame:
        """The day with every registered circle: what this run replaces, also where it yields no rows."""
        names = {"circle_lsr": "circle_code", "circle_code": "circle_code", "circle": "circle_slug"}
        columns = [F.lit(day).alias(p) if p not in names else F.col(names[p]).alias(p) for p in parts]
        return f.circle_registry.select(*columns).distinct()

    def write(step: str, df: DataFrame, name: str, parts: list[str]) -> None:
        path = f"{root}/{name}"
        schemas[name] = df.schema
        sinks.publish(df, path, parts, scope=covered(parts))
        n = read_back(name, parts).where(F.col(parts[0]) == F.lit(day)).count()
        log.append((step, path, n))

    # 1. usage and report
    usage = usage_ops.device_usage(f.radio_sessions, f.iot_registry, f.circle_registry, day)
    write("iot_usage", usage, "device_usage", ["day", "circle_lsr"])
    report = usage_ops.circle_report(read_back("device_usage", ["day", "circle_lsr"]).where(F.col("day") == day), day)
    write("iot_report", report.withColumn("day", F.lit(day)), "iot_circle_report", ["day"])

    # 2. cells
    dims = cell_ops.all_circle_dimensions(f.cell_inventory, f.circle_registry, day)
    write("cell_dimension", dims, "cell_dimension", ["partition_date", "circle_code"])
    tp = cell_ops.all_circle_throughput(f.cell_counters, f.cell_inventory, f.circle_registry, day)
    write("cell_throughput", tp, "cell_throughput", ["partition_date", "circle_code"])

    # 3. experience of every subscriber, from the throughput just written
    slugs = F.broadcast(f.circle_registry.select(F.col("circle_slug").alias("circle")))
    hourly = f.hourly_sessions.where((F.col("partition_date") == day) & F.col("imsi").isNotNull())
    hourly = exp_ops.unpack(hourly.join(slugs, "circle", "left_semi"))
    written_tp = read_back("cell_throughput", ["partition_date", "circle_code"]).where(
        F.col("partition_date") == day
    )
    written_tp = written_tp.withColumnRenamed("circle_slug", "circle")
    keys = ("circle", "partition_date", "hour", "end_cell_id")
    flagged = exp_ops.flag_throughput(exp_ops.cell_hours(hourly, extra=("circle",)), written_tp, keys=keys)
    summary = exp_ops.summary(flagged, group=("circle", "partition_date", "imsi")).select(*exp_ops.summary_columns())
    write("experience_summary", summary, "experience_summary", ["partition_date", "circle"])
    written_dims = read_back("cell_dimension", ["partition_date", "circle_code"]).where(
        F.col("partition_date") == day
    )
    most = exp_ops.most_used_cells(
        hourly, written_dims.withColumnRenamed("circle_slug", "circle"), group_extra=("circle",),
        dim_keys=("circle", "partition_date", "end_cell_id"),
    )
    write("most_used_cells", most, "most_used_cells", ["partition_date", "circle"])

    # 4. roaming alert history of the day
    alerts = roam_ops.alerts_history(f.roaming_lu_events, days=[day])
    write("roaming_alerts", alerts.withColumn("day", F.lit(day)), "roaming_alert_history", ["day"])

    return spark.createDataFrame(log, "step string, table string, rows bigint")
