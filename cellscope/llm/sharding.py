"""A reproducible global shuffle into shards with computable shard and slot.

Rows are numbered globally, a keyed Feistel permutation shuffles the numbers,
and row ``p`` of the shuffled order goes to slot ``p div shards`` of shard
``p mod shards``. Shard sizes differ by one row at most and slots have no gaps.
Given a row number, :func:`permute` tells its place without looking at any row.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.common import number_rows, read


def domain(rows: int) -> tuple[int, int]:
    """Two radices of near equal size whose product is at least ``rows``, and close to it."""
    root = max(2, math.isqrt(max(rows, 1)))
    a = min(range(root, root + 64), key=lambda x: -rows % x)
    return a, max(2, -(-rows // a))


def permute(number, rows: int, seed: int, rounds: int = 8) -> Column:
    """The place of row ``number`` (0 to ``rows`` - 1) in the shuffled order.

    The Feistel network works on pairs of digits with radices ``a`` and ``b``,
    where ``a * b >= rows``. Results outside the rows walk on along their cycle
    until they are inside. A cycle leaves the rows for at most ``a * b - rows``
    steps in a row, so that many steps always suffice; few rows take any.
    """
    a, b = domain(rows)
    keys = random.Random(seed)
    steps = F.array(*[F.struct(F.lit(keys.getrandbits(62)).alias("key"), F.lit((a, b)[i % 2]).cast("long").alias("radix")) for i in range(rounds + rounds % 2)])

    def once(x: Column) -> Column:
        right = F.pmod(x, F.lit(b).cast("long"))
        start = F.struct(((x - right) / b).cast("long").alias("left"), right.alias("right"))
        return F.aggregate(
            steps,
            start,
            lambda s, k: F.struct(s.right.alias("left"), F.pmod(s.left + F.pmod(F.xxhash64(s.right, k.key), k.radix), k.radix).alias("right")),
            lambda s: s.left * b + s.right,
        )

    first = once(number)
    if a * b == rows:
        return first
    walked = F.aggregate(F.sequence(F.lit(1), F.lit(a * b - rows)), first, lambda x, _: F.when(x < rows, x).otherwise(once(x)))
    return F.when(first < rows, first).otherwise(walked)


def shard_rows(df: DataFrame, shards: int, key: str, ties: tuple[str, ...] = (), seed: int = 1) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row of ``df``.

    The same rows, seed and shard count give the same result however the table
    is partitioned. ``key`` should identify rows; rows that share it are told
    apart by ``ties``, and rows equal in both are interchangeable. NULL keys
    are a key like any other. An empty table stays empty. Columns of ``df`` that are
    already named ``shard`` or ``slot`` are replaced, all others stay.
    """
    rows = df.count()
    place = permute(F.col("_row"), rows, seed)
    out = number_rows(df, key, ties, out="_row").withColumn("_place", place)
    shard = F.pmod("_place", F.lit(shards).cast("long"))
    return out.withColumns({"shard": shard.cast("int"), "slot": ((F.col("_place") - shard) / shards).cast("long")}).drop("_row", "_place")


def shuffled_shards(spark, data_dir: str, shards: int = 24) -> DataFrame:
    """Shard and slot of every row of table ``documents``, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit(""))
    rows = read(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    placed = shard_rows(rows, shards, "doc_id", ("text_crc32", "size"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
