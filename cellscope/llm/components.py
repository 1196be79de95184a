"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.common import stored


def _star(edges: DataFrame) -> DataFrame:
    """Link every ``a`` and its partners ``b`` in ``edges`` to the smallest of them.

    Minima are aggregated before the join, and the join can be split, so a node
    with very many partners is not gathered anywhere.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``, numbers or structs of them); the root is the smallest node reachable.

    Each round links the larger partners of every node to the smallest one
    (large star), then the smaller partners and the node itself (small star). The
    links of a component become a star around its root within a few rounds,
    about the logarithm of its size. Rounds are written to the shared folder.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    edges, before = stored(edges, "links"), None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before = now
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _star(large)
        pairs = F.explode(F.array(F.struct(F.col("a").alias("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b"))))
        edges = stored(small.select(pairs.alias("e")).select("e.a", "e.b").where("a <> b").distinct(), "links")
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots.select(F.col("b").alias("node"), F.col("b").alias("root")))
