"""Readers for the input feeds.

Every reader declares its schema and expresses selections as filters on bare
columns, so that Spark prunes partitions when a feed is stored partitioned
(``circle=<slug>/partition_date=<day>``) and pushes the filter into the
Parquet/ORC scan otherwise.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of feed ``name`` inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one feed with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_partitioned(spark: SparkSession, root: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read a partitioned dataset with a declared schema.

    The declared schema keeps partition values as text (a day is never turned
    into a date), and ``basePath`` keeps the partition columns when a caller
    later narrows the path.
    """
    return spark.read.schema(schema).option("basePath", root).format(fmt).load(root)


# How CSV files tell NULL from empty text and keep quotes and outer spaces, for readers and writers alike.
CSV_OPTIONS = {
    "header": "true", "nullValue": "\\N", "emptyValue": "", "escape": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def read_csv_text(spark: SparkSession, path: str, schema=None, **options: str) -> DataFrame:
    """Read a delivered CSV file with its header and every column as text."""
    reader = spark.read.option("header", True).option("inferSchema", False).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def circle_day_sessions(
    sessions: DataFrame, registry: DataFrame, day: str, circles: Iterable[str]
) -> DataFrame:
    """The day's radio sessions of the listed circle codes.

    An unknown circle code is an error rather than an empty result. The check
    reads only the registry, a small dimension table.
    """
    wanted = sorted(set(circles))
    known = {
        r.circle_code
        for r in registry.where(F.col("circle_code").isin(wanted)).select("circle_code").distinct().collect()
    }
    unknown = [c for c in wanted if c not in known]
    if unknown:
        raise ValueError(f"unknown circle code(s): {unknown}")
    return sessions.where((F.col("partition_date") == F.lit(day)) & F.col("circle").isin(wanted))


def hourly_partition(hourly: DataFrame, slug: str, day: str) -> DataFrame:
    """One circle slug and day of the hourly sessions, partition values kept as text."""
    return hourly.where((F.col("circle") == F.lit(slug)) & (F.col("partition_date") == F.lit(day)))


def inventory_snapshot(inventory: DataFrame, day: str) -> DataFrame:
    """Rows of the inventory snapshot taken on ``day`` (``yyyy-MM-dd``).

    Snapshots are labelled ``yyyyMMdd``. Coordinates are renamed to their
    output names; values stay as delivered text.
    """
    stamp = day.replace("-", "")
    return (
        inventory.where(F.col("snapshot_date") == F.lit(stamp))
        .withColumnsRenamed({"latitude": "cell_lat", "longitude": "cell_long"})
        .drop("snapshot_date")
    )


# Header names as delivered in inventory CSV files, mapped to column names.
INVENTORY_HEADER_NAMES = {
    "ECGI": "ecgi",
    "Cell_ID": "cell_id",
    "SAP_ID": "sap_id",
    "eNB_Name": "enb_name",
    "Sector": "sector",
    "EARFCN DL": "earfcn_dl",
    "Latitude": "latitude",
    "Longitude": "longitude",
}


def normalise_inventory_headers(df: DataFrame) -> DataFrame:
    """Rename delivered inventory headers (mixed case, a space) to column names."""
    renames = {}
    for c in df.columns:
        target = INVENTORY_HEADER_NAMES.get(c, c.strip().lower().replace(" ", "_"))
        if target != c:
            renames[c] = target
    return df.withColumnsRenamed(renames)


def dated_snapshot_scan(spark: SparkSession, template: str, day: str, **options: str) -> DataFrame:
    """Read the inventory CSV whose file name carries the day as ``yyyyMMdd``.

    ``template`` holds a ``{yyyymmdd}`` placeholder, for example
    ``/landing/inventory/cells_{yyyymmdd}.csv``.
    """
    path = template.format(yyyymmdd=day.replace("-", ""))
    return normalise_inventory_headers(read_csv_text(spark, path, **options))
