"""Repair of counter names that match no inventory cell: the nearest free names by edit distance.

Names within ``k`` edits of each other share a piece: of ``k + 1`` pieces of the one, ``k``
edits leave at least one as it is, moved by ``k`` places at most. So only names that share
a piece meet in the join, and the edit distance decides among them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.functions.text import strip_ws

MAX_EDITS = 2


def _plain(name: str) -> Column:
    """A name as it is compared: without case and outer white space."""
    return F.lower(strip_ws(name))


def _pieces(text: Column, lengths: list[Column], edits: int, moved: int) -> Column:
    """Pieces of ``text`` as a name of each of ``lengths`` would be cut, moved by up to ``moved`` places."""
    found = []
    for length in lengths:
        for i in range(edits + 1):
            first, after = F.floor(length * i / (edits + 1)), F.floor(length * (i + 1) / (edits + 1))
            for by in range(-moved, moved + 1):
                start = (first + by).cast("int")
                piece = F.substring(text, start + 1, (after - first).cast("int"))
                fits = (length >= 0) & (start >= 0) & (start + after - first <= F.length(text))
                found.append(F.when(fits, F.struct(length.cast("int").alias("length"), F.lit(i).alias("piece"), piece.alias("text"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def similar_names(left: DataFrame, right: DataFrame, within: list[str], edits: int = MAX_EDITS) -> DataFrame:
    """``within, name, other, edits`` for all names of ``left`` and ``right`` (column ``name``) at most ``edits`` apart.

    Only names with equal values in the columns ``within`` are compared.
    """
    a = left.select(*within, "name", _plain("name").alias("a"))
    b = right.select(*within, F.col("name").alias("other"), _plain("name").alias("b"))
    a = a.withColumn("key", F.explode(_pieces(F.col("a"), [F.length("a") + d for d in range(-edits, edits + 1)], edits, edits)))
    b = b.withColumn("key", F.explode(_pieces(F.col("b"), [F.length("b")], edits, 0)))
    pairs = a.join(b, [*within, "key"]).select(*within, "name", "other", F.levenshtein("a", "b", edits).alias("edits"))
    return pairs.where("edits >= 0").distinct()


def counter_name_repair(counters: DataFrame, dimensions: DataFrame, edits: int = MAX_EDITS) -> DataFrame:
    """Per day, every counter name (``ne_name, cnum``) without an inventory cell, and the free cells nearest to it.

    ``dimensions`` are the decoded cells of all circles with their ``partition_date``. A cell is free when
    no counter has its name. ``proposal`` is the nearest free cell if there is one alone.
    """
    key = ["day", "name", "cnum"]
    names = counters.where(F.col("cnum").isNotNull()).groupBy(F.col("partition_date").alias("day"), F.col("ne_name").alias("name"), "cnum").agg(F.count("*").alias("counter_rows"))
    cells = dimensions.where(F.col("ne_name").isNotNull() & F.col("cnum").isNotNull()).select(F.col("partition_date").alias("day"), F.col("ne_name").alias("name"), "cnum").distinct()
    lost, free = names.join(cells, key, "left_anti"), cells.join(names, key, "left_anti")
    # Per number of edits first: the nearest names are then one row.
    near = similar_names(lost, free, ["day", "cnum"], edits).groupBy(*key, "edits").agg(F.array_sort(F.collect_set("other")).alias("candidates"))
    near = near.groupBy(*key).agg(F.min("edits").alias("edits"), F.min_by("candidates", "edits").alias("candidates"))
    found = lost.join(near, key, "left").withColumn("candidates", F.coalesce("candidates", F.array().cast("array<string>")))
    proposal = F.when(F.size("candidates") == 1, F.col("candidates")[0])
    return found.select("day", F.col("name").alias("ne_name"), "cnum", "counter_rows", "edits", "candidates", proposal.alias("proposal"))
