"""Access to a folder of input feeds, and data-derived default parameters.

Jobs take explicit parameters (day, circle, slot, subscriber). When a caller
leaves one out, the job derives it from the data with a single small
aggregate: the latest load day, the circle with the most cells, the circle
where the study cohort is most active, the busiest subscriber, the latest
roaming slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.sources.stores import Stores
from cellscope.sources.tables import read_table


class Feeds:
    """The input feeds of one data folder, or of other stores, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, data_dir: str | Stores):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if isinstance(self.data_dir, Stores):
            return self.data_dir.read(self.spark, name)
        return read_table(self.spark, self.data_dir, name)


def latest_day(df: DataFrame, column: str = "partition_date") -> str:
    """The latest load day present in a feed."""
    return df.agg(F.max(column)).first()[0]


def latest_snapshot_day(inventory: DataFrame) -> str:
    """The latest inventory snapshot as ``yyyy-MM-dd``."""
    s = latest_day(inventory, "snapshot_date")
    return f"{s[0:4]}-{s[4:6]}-{s[6:8]}"


def largest_circle(inventory: DataFrame, circle_registry: DataFrame, day: str) -> str:
    """The registered circle with the most inventory rows in the day's snapshot (ties: lowest code)."""
    snap = inventory.where(F.col("snapshot_date") == F.lit(day.replace("-", "")))
    reg = F.broadcast(circle_registry.select("circle_code", "mnc"))
    counts = snap.join(reg, F.substring(snap["ecgi"], 4, 3) == reg["mnc"]).groupBy("circle_code").count()
    row = counts.orderBy(F.col("count").desc(), F.col("circle_code")).first()
    if row is None:
        return circle_registry.agg(F.min("circle_code")).first()[0]
    return row["circle_code"]


def cohort_circle(hourly: DataFrame, cohort: DataFrame, circle_registry: DataFrame, day: str) -> tuple[str, str]:
    """(code, slug) of the circle where the cohort has the most hourly rows on ``day`` (ties: lowest code)."""
    from cellscope.operators.experience import cohort_ids

    ids = cohort_ids(cohort).select("imsi").distinct()
    rows = hourly.where(F.col("partition_date") == F.lit(day)).join(ids, "imsi", "left_semi")
    reg = F.broadcast(circle_registry.select("circle_code", F.col("circle_slug").alias("circle")))
    counts = rows.join(reg, "circle").groupBy("circle_code", "circle").count()
    row = counts.orderBy(F.col("count").desc(), F.col("circle_code")).first()
    if row is None:
        first = circle_registry.orderBy("circle_code").first()
        return first["circle_code"], first["circle_slug"]
    return row["circle_code"], row["circle"]


def circle_slug(circle_registry: DataFrame, code: str) -> str:
    row = circle_registry.where(F.col("circle_code") == F.lit(code)).first()
    if row is None:
        raise ValueError(f"unknown circle code: {code}")
    return row["circle_slug"]


def busiest_subscriber(features: DataFrame) -> int:
    """The subscriber with the most feature rows (ties: lowest IMSI)."""
    row = features.where(F.col("imsi").isNotNull()).groupBy("imsi").count().orderBy(F.col("count").desc(), F.col("imsi")).first()
    if row is None:
        raise ValueError("no usable sessions")
    return int(row["imsi"])
