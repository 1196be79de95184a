"""Benchmark passages inside documents: a prefix-filtered set join with exact windows.

Each benchmark item gives its windows of ten consecutive words. Seen as a set
of five-word shingles, a window can only occur in a document that has all of
them, so one shingle suffices to find it: the necessary prefix of a containment
join at threshold one. The join uses the rarest shingle of each window, counted
over all documents, so that common phrases produce few candidates. The position
of the shingle fixes where the window must start and end (positional and length
bound), and the words there are compared one by one.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.llm.common import PUNCTUATION, ascii_lower, read, shingle_rows, shingle_token, stored, words

WINDOW, SHINGLE = 10, 5
# Rows of window shingles (hashes and numbers) up to which they are broadcast.
BROADCAST_ROWS = 2_000_000


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of all items with the items that hold them.

    An item shorter than ``window`` words is one window; an item without words has none.
    """
    items = benchmark.select("item_id", words(ascii_lower("text"), PUNCTUATION).alias("w")).where(F.size("w") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - window + 1, F.lit(1)))
    rows = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("w", i, window))).alias("window"))
    return rows.groupBy("window").agg(F.collect_set("item_id").alias("items"))


def window_tokens(windows: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Every shingle of every window with its ``offset``; a window shorter than a shingle is its own."""

    def token(i: Column) -> Column:
        sized = [shingle_token([F.get("window", i + j) for j in range(k)]) for k in range(1, shingle + 1)]
        return F.get(F.array(*sized), F.least(F.size("window"), F.lit(shingle)) - 1)

    offsets = F.sequence(F.lit(0), F.greatest(F.size("window") - shingle, F.lit(0)))
    rows = windows.select("*", F.posexplode(F.transform(offsets, token)).alias("offset", "token"))
    return rows


def find_windows(docs: DataFrame, windows: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Occurrences of the windows in ``docs`` (columns ``w`` and others, kept): adds ``start``, ``length`` and ``items``."""
    tokens = stored(window_tokens(windows, shingle), "window-tokens")
    sizes = sorted(r[0] for r in tokens.select(F.least(F.size("window"), F.lit(shingle))).distinct().collect())
    if not sizes:
        return docs.limit(0).select("*", F.lit(0).alias("start"), F.lit(0).alias("length"), F.array().cast(windows.schema["items"].dataType).alias("items"))
    known = tokens.select("token").distinct()
    n = tokens.count()
    known = F.broadcast(known) if n <= BROADCAST_ROWS else known
    common = shingle_rows(docs.select("w"), "w", sizes).join(known, "token").groupBy("token").agg(F.count("*").alias("n"))
    ranked = tokens.join(common, "token")  # a window with an unseen shingle occurs nowhere
    rarest = ranked.groupBy("window", "items").agg(
        F.count("*").alias("seen"), F.min(F.struct("n", "token", "offset")).alias("rarest")
    ).where(F.col("seen") == F.greatest(F.size("window") - shingle, F.lit(0)) + 1)
    prefix = stored(rarest.select("window", "items", "rarest.token", "rarest.offset"), "window-prefixes")
    if n <= BROADCAST_ROWS:
        candidates = shingle_rows(docs, "w", sizes).join(F.broadcast(prefix), "token")
    else:  # the join shuffles one row per word: send those without the documents' words, and fetch these for the candidates
        keys = [c for c in docs.columns if c != "w"]
        places = shingle_rows(docs, "w", sizes).select(*keys, "pos", "token").join(prefix, "token")
        places = places.withColumnsRenamed({c: f"_{c}" for c in keys})
        same_row = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys])
        candidates = docs.dropDuplicates(keys).join(places, same_row)
    start, length = F.col("pos") - F.col("offset"), F.size("window")
    same = (start >= 0) & (F.slice("w", F.greatest(start, F.lit(0)) + 1, length) == F.col("window"))
    return candidates.where(same).select(*docs.columns, start.alias("start"), length.alias("length"), "items")


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document the words hit by benchmark windows and the items they come from.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    Returns ``doc_id, text_id, n_words, n_hit, items`` with one row per document, hit or
    not. Only A-Z are lower-cased; words end at ASCII punctuation. NULL and empty
    texts have no words. Repeated documents are counted alike, row by row.
    """
    docs = documents.select("doc_id", F.xxhash64("text").alias("text_id"), words(ascii_lower("text"), PUNCTUATION).alias("w"))
    found = find_windows(docs, benchmark_windows(benchmark, window))
    # A word position and an item count once, however many windows cover them.
    hits = found.groupBy("doc_id", "text_id").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.array_distinct(F.flatten(F.collect_set("items"))).alias("items")
    )
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s.start, s.start + s.length - 1)))
    hits = hits.select(F.col("doc_id").alias("_doc"), F.col("text_id").alias("_text"), F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), "items")
    counted = docs.select("doc_id", "text_id", F.size("w").cast("long").alias("n_words"))
    joined = counted.join(hits, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_id") == F.col("_text")), "left")
    none = F.array().cast(hits.schema["items"].dataType)
    return joined.select("doc_id", "text_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", none).alias("items"))


def benchmark_contamination(spark, data_dir: str) -> DataFrame:
    """Every document's contamination with the items of table ``benchmark``, with a digest of the item ids."""
    found = contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
