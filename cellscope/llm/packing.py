"""Length buckets with the least padding, and batches of a token budget inside them.

Documents of similar length share a bucket and are padded to its longest one.
The bucket boundaries are chosen by dynamic programming over the histogram of all
exact lengths, so no other choice of as many buckets pads less. Inside a bucket, a
batch holds as many documents as fit the token budget at the padded length.

The histogram is small: ``n`` different lengths take ``n * n / 2`` tokens at least, so a
corpus of a million million tokens has under 1.5 million of them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.common import number_rows, read, stored

BUCKETS, TOKEN_BUDGET = 16, 65_536

# How the vocabulary's rank files split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _encoding(ranks: bytes):
    """The encoding of a Python worker, kept for the tasks that follow on it."""
    import tiktoken

    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=merges, special_tokens={})


def count_tokens(documents: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, text_id, n_tokens`` for ``doc_id, text``, with the vocabulary of a rank file; NULL has no tokens."""
    with open(rank_file, "rb") as f:
        ranks = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks.value)
        for b in batches:
            n = np.fromiter((len(encoding.encode_ordinary(t.as_py() or "")) for t in b.column("text")), np.int64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("text_id"), pa.array(n)], ["doc_id", "text_id", "n_tokens"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_id"), "text")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_id long, n_tokens long")


def best_buckets(counts: np.ndarray, tokens: np.ndarray, longest: np.ndarray, buckets: int) -> list[int]:
    """Last class of each bucket for the least padding with at most ``buckets`` buckets.

    Classes ascend; they have ``counts`` documents with ``tokens`` tokens in all,
    the longest having ``longest``. ``cost[j]`` is the least padding of the first ``j`` classes.
    A bucket from class ``i`` to ``j`` pads to ``longest[j]``, so as a function of that
    length every ``i`` is a line, and the lowest lines so far form a hull that is
    walked through once per bucket.
    """
    size = len(counts)
    n, t = ([0, *np.cumsum(x).tolist()] for x in (counts, tokens))
    cost: list[int | None] = [0] + [None] * size
    cuts = []
    for _ in range(min(buckets, size)):
        new, cut = list(cost), [-1] * (size + 1)
        hull: list[tuple[int, int, int]] = []  # height at length 0, documents before, first class
        at = 0
        for j, length in enumerate(longest.tolist(), 1):
            if cost[j - 1] is not None:
                h, d = cost[j - 1] + t[j - 1], n[j - 1]
                while len(hull) > 1 and (h - hull[-2][0]) * (hull[-1][1] - hull[-2][1]) <= (hull[-1][0] - hull[-2][0]) * (d - hull[-2][1]):
                    hull.pop()
                hull.append((h, d, j - 1))
                at = min(at, len(hull) - 1)
            while at + 1 < len(hull) and hull[at + 1][0] - hull[at + 1][1] * length <= hull[at][0] - hull[at][1] * length:
                at += 1
            if hull:
                padding = hull[at][0] + (n[j] - hull[at][1]) * length - t[j]
                if new[j] is None or padding < new[j]:
                    new[j], cut[j] = padding, hull[at][2]
        cost = new
        cuts.append(cut)
    ends, j = [], size
    for cut in reversed(cuts):
        if j and cut[j] >= 0:  # else one bucket fewer does as well
            ends.append(j - 1)
            j = cut[j]
    return ends[::-1]


def pack(lengths: DataFrame, key: str = "doc_id", ties: tuple[str, ...] = (), buckets: int = BUCKETS, budget: int = TOKEN_BUDGET) -> DataFrame:
    """Add ``bucket, padded_length, batch, slot`` to every row of ``lengths`` (a column ``n_tokens``).

    A batch takes ``budget div padded_length`` documents, one at least: a document
    beyond the budget is a batch of its own and stays whole. Batches are numbered from
    0 in each bucket and only its last one may be smaller. Rows enter batches in
    hashed order of ``key``; NULL keys count as a key. An empty table stays empty.
    Other columns stay, but columns that already have one of the new names are replaced.
    """
    lengths = lengths.drop("bucket", "padded_length", "batch", "slot")
    histogram = sorted(tuple(r) for r in lengths.groupBy("n_tokens").agg(F.count("*")).collect())
    length, counts = np.array(histogram, np.int64).reshape(-1, 2).T
    longest = length[best_buckets(counts, counts * length, length, buckets)].tolist()
    ends = F.array(*[F.lit(n).cast("long") for n in longest]).cast("array<long>")
    bucket = F.size(F.filter(ends, lambda end: end < F.col("n_tokens")))
    lengths = lengths.withColumn("bucket", bucket).withColumn("padded_length", F.get(ends, F.col("bucket")))
    placed = number_rows(lengths, key, ties, within=["bucket"], out="_row")
    size = F.greatest(F.floor(F.lit(budget) / F.greatest("padded_length", F.lit(1))), F.lit(1))
    slot = F.pmod("_row", size)
    return placed.withColumns({"batch": ((F.col("_row") - slot) / size).cast("long"), "slot": slot.cast("int")}).drop("_row")


def pack_documents(documents: DataFrame, rank_file: str) -> DataFrame:
    """Token count, bucket and batch of every document of ``doc_id, text``."""
    return pack(stored(count_tokens(documents, rank_file), "token-counts"), "doc_id", ("text_id",)).drop("text_id")


def packed_batches(spark, data_dir: str, rank_file: str | None = None) -> DataFrame:
    """Bucket and batch of every row of table ``documents``."""
    return pack_documents(read(spark, data_dir, "documents"), rank_file or default_rank_file())


def default_rank_file() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
