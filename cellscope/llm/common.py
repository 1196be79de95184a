"""Helpers shared by the operators: tables, words, shingles and row numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellscope.session import output_dir
from cellscope.sources.tables import table_path

# Words end at ASCII white space, or at every ASCII character but letters and digits.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
PUNCTUATION = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables, with the columns it has."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared folder and read it back.

    Later steps then read files that every executor sees instead of computing
    ``df`` again, also after an executor is lost.
    """
    path = output_dir(df.sparkSession, "llm", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, LOWER)


def words(text, breaks: str = WHITE_SPACE) -> Column:
    """The words of a text between ``breaks``; NULL has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), breaks), "")


def shifted(array: str, by: int) -> Column:
    """``array`` without its first ``by`` elements."""
    return F.slice(array, by + 1, F.greatest(F.size(array), F.lit(1)))


def shingle_rows(df: DataFrame, array: str, sizes: Sequence[int]) -> DataFrame:
    """One row per word position and shingle size, with columns ``pos`` and ``token``.

    ``token`` is a hash of the ``size`` words from ``pos`` (0-based) on. Near
    the end of a text the words run out; such a token hashes what is left and,
    like any hash collision, is weeded out by the exact test that follows.
    Zipped array slices keep this inside generated code.
    """
    k = max(sizes)
    zipped = F.arrays_zip(*[shifted(array, i).alias(f"w{i}") for i in range(k)])
    rows = df.select("*", F.posexplode(zipped).alias("pos", "_s"))
    tokens = [shingle_token([F.col(f"_s.w{i}") for i in range(size)]) for size in sizes]
    token = tokens[0] if len(tokens) == 1 else F.explode(F.array(*tokens))
    return rows.withColumn("token", token).drop("_s")


def shingle_token(parts: Sequence[Column]) -> Column:
    """Hash of a shingle's words."""
    return F.xxhash64(F.lit(len(parts)), *parts)


def number_rows(
    df: DataFrame, key: str, ties: Sequence[str] = (), within: Sequence[str] = (), out: str = "row", buckets: int = 1024
) -> DataFrame:
    """Number the rows 0, 1, 2, ... without gaps, per value of ``within`` if given.

    Rows are dealt into ``buckets`` by a hash of ``key`` and ``ties``, counted per
    bucket, and numbered inside each bucket in their order; the rows of all
    earlier buckets are added. No task holds more than some buckets, so
    a value of ``within`` with a third of all rows is spread like any other,
    and the numbers depend on the rows alone, not on how they are partitioned.
    The table of bucket counts has at most ``buckets`` rows per ``within``.
    """
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(key, *ties), F.lit(buckets)))
    keys = [*within, "_bucket"]
    before = Window.partitionBy(*within).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = df.groupBy(*keys).agg(F.count("*").alias("_n"))
    starts = sizes.select(*keys, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(key, *ties)) - 1
    numbered = df.withColumn("_inside", inside).join(F.broadcast(starts), keys)
    return numbered.withColumn(out, F.col("_before") + F.col("_inside")).drop("_bucket", "_inside", "_before")
