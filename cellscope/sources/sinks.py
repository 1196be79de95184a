"""Sinks: partitioned appends and versioned tables that are replaced without deleting files.

Plain Parquet/ORC folders cannot update rows in place, and jobs never delete
files they did not create in the same run. Tables that a re-run must replace
(a day of alert history, a day and circle of usage, a stream result revised
by late data) are therefore kept as *versioned* tables:

* every write adds a new folder ``version=<v>/attempt=<id>`` holding the rows
  it produces (partitioned further when asked), and then a ``_scope`` folder
  with the same name listing the scope keys it covers (for example a day and
  circle, or a row key);
* the current table is, per scope key, the rows of the latest version
  covering it; a version written by several attempts (a retried stream
  batch) counts once, by its smallest attempt id, and an attempt that failed
  before writing its scope is ignored.

Nothing is overwritten or removed, so a retry or a concurrent reader never
sees a half-replaced table. :func:`compact` copies the current rows to a new
location; the owner of the old folder removes it once no reader needs it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "version"
ATTEMPT = "attempt"
TOMBSTONE = "_deleted"
# Batches of a stream per generation of its table.
GENERATION = 50


def append_partitioned(
    df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "orc", files: int = 1
) -> None:
    """Append ``df`` to a folder partitioned by ``partition_cols``, ``files`` files per partition.

    Rows are shuffled on the partition columns (plus a hash bucket when
    ``files`` > 1), so each partition value is written by ``files`` tasks.
    """
    cols = [F.col(c) for c in partition_cols]
    if files > 1:
        cols.append(F.pmod(F.xxhash64(*df.columns), F.lit(files)))
    df.repartition(*cols).write.mode("append").partitionBy(*partition_cols).format(fmt).save(path)


def new_version() -> int:
    """A version number that grows with wall-clock time (for batch runs)."""
    return time.time_ns() // 1000


def write_version(
    df: DataFrame,
    root: str,
    version: int,
    scope: DataFrame | None,
    scope_cols: Sequence[str],
    partition_by: Sequence[str] = (),
) -> str:
    """Write one version of a versioned table and then the scope keys it covers.

    ``scope`` lists the keys this version replaces; ``None`` takes the keys of
    the rows just written, read back from storage (the partition folders when
    the scope columns are partition columns) so ``df`` is computed only once.
    With no ``scope_cols`` the version replaces the whole table. Returns the
    attempt id.
    """
    attempt = uuid.uuid4().hex
    path = f"{root}/{VERSION}={version}/{ATTEMPT}={attempt}"
    if partition_by:
        # Rebalance on the partition columns: adaptive execution then merges
        # small partitions and splits a skewed one, so each folder gets a few
        # right-sized files instead of one per task.
        df = df.hint("rebalance", *partition_cols_checked(df, partition_by))
        writer = df.write.mode("errorifexists").partitionBy(*partition_by)
    else:
        writer = df.write.mode("errorifexists")
    writer.parquet(path)
    spark = df.sparkSession
    if not scope_cols:
        keys = spark.createDataFrame([(True,)], "whole boolean")
    elif scope is None:
        written = spark.read.schema(df.schema).option("basePath", path).parquet(path)
        keys = written.select(*scope_cols).distinct()
    else:
        keys = scope.select(*scope_cols).distinct()
    keys.write.mode("errorifexists").parquet(f"{root}/_scope/{VERSION}={version}/{ATTEMPT}={attempt}")
    return attempt


def partition_cols_checked(df: DataFrame, cols: Sequence[str]) -> list[str]:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"partition columns missing: {missing}")
    return list(cols)


def publish(
    df: DataFrame, root: str, partition_cols: Sequence[str], scope: DataFrame | None = None
) -> tuple[int, str]:
    """Replace the partitions ``df`` covers (or ``scope`` lists) with a new version.

    Returns ``(version, attempt)``; :func:`read_written` reads the rows back.
    """
    version = new_version()
    return version, write_version(df, root, version, scope, partition_cols, partition_by=partition_cols)


def _scopes(spark: SparkSession, root: str, schema, scope_cols: Sequence[str]) -> DataFrame:
    fields = [f for f in schema.fields if f.name in scope_cols] if scope_cols else [T.StructField("whole", T.BooleanType())]
    scope_schema = T.StructType([*fields, T.StructField(VERSION, T.LongType()), T.StructField(ATTEMPT, T.StringType())])
    scopes = spark.read.schema(scope_schema).option("basePath", f"{root}/_scope").parquet(
        f"{root}/_scope/{VERSION}=*/{ATTEMPT}=*"
    )
    # One attempt per version: the smallest id among those that wrote their scope.
    chosen = scopes.groupBy(VERSION).agg(F.min(ATTEMPT).alias(ATTEMPT))
    return scopes.join(chosen, [VERSION, ATTEMPT], "left_semi")


def with_known_scope(scope: DataFrame, root: str) -> DataFrame:
    """``scope`` and every scope key that the table at ``root`` has so far.

    For runs over a whole feed: what they no longer produce must go from the table too.
    """
    try:
        known = _scopes(scope.sparkSession, root, scope.schema, scope.columns)
    except AnalysisException:  # no version yet
        return scope.distinct()
    return scope.union(known.select(*scope.columns)).distinct()


def _data(spark: SparkSession, root: str, schema) -> DataFrame:
    data_schema = T.StructType(
        [*schema.fields, T.StructField(VERSION, T.LongType()), T.StructField(ATTEMPT, T.StringType())]
    )
    return spark.read.schema(data_schema).option("basePath", root).parquet(f"{root}/{VERSION}=*/{ATTEMPT}=*")


def read_current(spark: SparkSession, root: str, schema, scope_cols: Sequence[str]) -> DataFrame:
    """Current rows of a versioned table: per scope key, the latest version's rows.

    ``schema`` is the table's row schema. Rows flagged as tombstones (column
    ``_deleted`` true, when present) are dropped.
    """
    scopes = _scopes(spark, root, schema, scope_cols)
    data = _data(spark, root, schema)
    if scope_cols:
        latest = scopes.groupBy(*scope_cols).agg(F.max(VERSION).alias(VERSION))
        latest = latest.join(scopes.select(VERSION, ATTEMPT).distinct(), VERSION)
        cond = [data[c].eqNullSafe(latest[c]) for c in scope_cols]
        cur = data.join(latest, [*cond, data[VERSION] == latest[VERSION], data[ATTEMPT] == latest[ATTEMPT]], "left_semi")
    else:
        last = scopes.agg(F.max_by(ATTEMPT, VERSION).alias(ATTEMPT), F.max(VERSION).alias(VERSION))
        cur = data.join(F.broadcast(last), [VERSION, ATTEMPT], "left_semi")
    if TOMBSTONE in schema.fieldNames():
        cur = cur.where(~F.col(TOMBSTONE))
    return cur.select(*[c for c in schema.fieldNames() if c != TOMBSTONE])


def read_log(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every version of an append-only versioned log, each counted once; keeps the ``version`` column."""
    scopes = _scopes(spark, root, schema, [])
    data = _data(spark, root, schema)
    return data.join(scopes.select(VERSION, ATTEMPT), [VERSION, ATTEMPT], "left_semi").drop(ATTEMPT)


def _generation(spark: SparkSession, root: str) -> int | None:
    """The latest complete generation of a table that a stream keeps."""
    try:
        return spark.read.schema("generation long").parquet(f"{root}/_generations").agg(F.max("generation")).first()[0]
    except AnalysisException:  # nothing written yet
        return None


def upsert_batch(df: DataFrame, root: str, batch: int, schema, scope_cols: Sequence[str], scope: DataFrame | None = None, every: int = GENERATION) -> None:
    """Write a stream's batch into a versioned table whose readers list a bounded number of folders.

    The table is kept in generations of ``every`` batches. The first batch of a
    generation copies the current rows into it, so readers need the latest one
    only. Older generations are left for the table's owner to remove. A
    repeated batch counts once.
    """
    spark, now = df.sparkSession, batch // every
    last = _generation(spark, root)
    if last is None or last < now:
        if last is not None:
            current = read_current(spark, f"{root}/generation={last}", schema, scope_cols)
            if TOMBSTONE in schema.fieldNames():
                current = current.withColumn(TOMBSTONE, F.lit(False))
            write_version(current, f"{root}/generation={now}", batch - 1, None, scope_cols)
        spark.createDataFrame([(now,)], "generation long").write.mode("append").parquet(f"{root}/_generations")
    write_version(df, f"{root}/generation={now}", batch, scope, scope_cols)


def read_upserted(spark: SparkSession, root: str, schema, scope_cols: Sequence[str]) -> DataFrame:
    """Current rows of a table written by :func:`upsert_batch`."""
    return read_current(spark, f"{root}/generation={_generation(spark, root)}", schema, scope_cols)


def read_written(spark: SparkSession, root: str, schema, version: int, attempt: str) -> DataFrame:
    """The rows one write put into a versioned table (what a run published)."""
    path = f"{root}/{VERSION}={version}/{ATTEMPT}={attempt}"
    return spark.read.schema(schema).option("basePath", path).parquet(path)


def compact(
    spark: SparkSession, root: str, target: str, schema, scope_cols: Sequence[str], partition_by: Sequence[str] = ()
) -> None:
    """Write the current rows of a versioned table as the first version of a new table at ``target``.

    Readers switch to ``target`` when it is complete; the old folder is left
    for its owner to remove once no reader needs it.
    """
    current = read_current(spark, root, schema, scope_cols)
    write_version(current, target, new_version(), None, scope_cols, partition_by=partition_by)
