"""Ranked lexical search: the best documents for each query by the words they share.

Rare words weigh more, repeated words add less each time, and long documents
need more of them. Every task indexes blocks of documents: per word a posting
list of the documents that hold it, with what it adds to their scores, and over
each list a sparse table that answers range-maximum queries. A query starts with the
whole block as one interval of documents. The interval with the highest bound,
the sum of its words' maxima in it, is split at the document with the
greatest of these maxima; that document is scored, and both sides get bounds of
their own. Once the best bound left is below the worst document kept, nothing
better can follow.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush, heapreplace
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.common import read, stored

TOP = 50
# Documents whose postings a task holds at once, and bytes of query texts searched together.
BLOCK, QUERY_BYTES = 16_384, 32_000_000
SPLITS = 32

# Words are runs of ASCII letters, digits and all characters beyond ASCII; A-Z count as a-z.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The words of a text in their order."""
    return (text or b"").translate(_FOLD).split()


def count_terms(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: a document's length, and how often it holds which words of ``vocabulary``."""
    known = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = known.value.get
        for b in batches:
            lengths, found, counts, ends = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)], [0]
            for text in b.column("text"):
                words = terms(text.as_py())
                numbers = np.fromiter((i for i in map(find, words) if i is not None), np.int64)
                distinct, times = np.unique(numbers, return_counts=True)
                lengths.append(len(words))
                found.append(distinct)
                counts.append(times)
                ends.append(ends[-1] + len(distinct))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x), pa.int32())) for x in (found, counts)]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(lengths, pa.int64()), *lists], ["doc_id", "n_terms", "terms", "counts"])

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_terms long, terms array<int>, counts array<int>")


class PostingLists:
    """The posting lists of a block of documents, one after the other, with range maxima.

    ``held`` lists the words of each document, ``impacts`` what they add to its score.
    """

    def __init__(self, sizes: np.ndarray, held: np.ndarray, impacts: np.ndarray, words: int) -> None:
        self.documents = len(sizes)
        documents = np.repeat(np.arange(len(sizes)), sizes)
        order = np.argsort(held, kind="stable")
        self.document, self.impact = documents[order], np.r_[impacts[order], -1]
        self.key = held[order] * np.int64(self.documents + 1) + self.document  # ascends over all lists
        self.starts = np.searchsorted(held[order], np.arange(words + 1))
        self.best = [np.arange(len(order))]  # per power of two: the place of the maximum from each place on
        while 2 << (len(self.best) - 1) <= max(np.diff(self.starts), default=0):
            half = 1 << (len(self.best) - 1)
            a, b = self.best[-1][:-half], self.best[-1][half:]
            self.best.append(np.where(self.impact[a] >= self.impact[b], a, b))
        self.offset = np.cumsum([0, *map(len, self.best)])[:-1]
        self.table = np.concatenate(self.best)

    def maxima(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Places of the greatest impact from ``a`` to before ``b``; -1, whose impact is -1, for an empty range."""
        size = np.maximum(b - a, 1)
        level = np.frexp(size.astype(float))[1] - 1
        empty = b <= a
        left = self.table[np.where(empty, 0, self.offset[level] + a)]
        right = self.table[np.where(empty, 0, self.offset[level] + b - (1 << level))]
        return np.where(empty, -1, np.where(self.impact[left] >= self.impact[right], left, right))

    def top(self, words: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The ``k`` best ``(score, -document)`` for a query of distinct ``words``; equal scores go to the first documents."""
        kept: list[tuple[int, int]] = []
        waiting: list[tuple[int, int, int]] = []  # intervals as (-bound, first document, number)
        intervals: list[tuple] = []

        def add(a: np.ndarray, b: np.ndarray, first: np.ndarray) -> None:
            places = self.maxima(a, b)
            impacts = self.impact[places]
            bounds = np.where(places >= 0, impacts, 0).sum(axis=1)
            split = self.document[places[np.arange(len(places)), impacts.argmax(axis=1)]]
            for i in np.flatnonzero(bounds > 0).tolist():
                heappush(waiting, (-int(bounds[i]), int(first[i]), len(intervals)))
                intervals.append((a[i], b[i], split[i]))

        if len(self.document) and len(words):
            add(self.starts[words][None], self.starts[words + 1][None], np.zeros(1, np.int64))
        while waiting:
            taken = []
            while waiting and len(taken) < SPLITS:
                bound, first, i = heappop(waiting)
                if len(kept) == k and (-bound, -first) <= kept[0]:  # all others are no better
                    waiting.clear()
                    break
                taken.append((first, *intervals[i]))
                intervals[i] = ()
            if not taken:
                break
            first, a, b, at = map(np.array, zip(*taken))
            place = np.searchsorted(self.key, words * np.int64(self.documents + 1) + at[:, None])
            hit = (place < b) & (self.document[np.minimum(place, len(self.document) - 1)] == at[:, None])
            for score, document in zip((self.impact[place] * hit).sum(axis=1).tolist(), at.tolist()):
                if len(kept) < k:
                    heappush(kept, (score, -document))
                elif (score, -document) > kept[0]:
                    heapreplace(kept, (score, -document))
            add(np.concatenate([a, place + hit]), np.concatenate([place, b]), np.concatenate([first, at + 1]))
        return kept


def _best(postings: DataFrame, queries: list[np.ndarray], weights: np.ndarray, documents: int, total: int, k: int) -> DataFrame:
    """Per block of documents the ``k`` best ones for each query: ``query, doc_id, score``."""
    shared = postings.sparkSession.sparkContext.broadcast((queries, weights))

    def search(block: pa.Table) -> pa.RecordBatch:
        queries, weights = shared.value
        block = block.sort_by("doc_id").combine_chunks()  # so that equal scores rank by id; NULL ids come last
        lists = [block.column(name).combine_chunks() for name in ("terms", "counts")]
        sizes = lists[0].value_lengths().to_numpy()
        held, times = (x.flatten().to_numpy().astype(np.int64) for x in lists)
        length = 50 + 50 * block.column("n_terms").to_numpy() * documents // max(total, 1)
        impacts = weights[held] * (1_000_000_000 * times // (1000 * times + 20 * np.repeat(length, sizes)))
        index = PostingLists(sizes, held, impacts, len(weights))
        rows = [(q, -d, s) for q, words in enumerate(queries) for s, d in index.top(words, k)]
        number, at, score = np.array(rows, np.int64).reshape(-1, 3).T
        found = block.column("doc_id").take(pa.array(at)).combine_chunks()
        return pa.RecordBatch.from_arrays([pa.array(number), found, pa.array(score)], ["query", "doc_id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for b in batches:
            for at in range(0, b.num_rows, BLOCK):
                held.append(b.slice(at, BLOCK))
                if sum(x.num_rows for x in held) >= BLOCK:
                    yield search(pa.Table.from_batches(held))
                    held = []
        if held:
            yield search(pa.Table.from_batches(held))

    return postings.mapInArrow(run, f"query long, doc_id {postings.schema['doc_id'].dataType.simpleString()}, score long")


def _query_blocks(queries: DataFrame) -> Iterator[list[tuple]]:
    """Queries as ``(item_id, words)`` in parts of about ``QUERY_BYTES``."""
    part, size = [], 0
    for item, text in queries.select("item_id", F.col("text").cast("binary")).toLocalIterator():
        part.append((item, sorted(set(terms(text)))))
        size += len(text or b"")
        if size >= QUERY_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def search(documents: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best documents for each query: ``item_id, rank, doc_id, score``.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored. With ``N``
    documents that have words, ``L`` words in all of them, ``n`` in one, and a
    word in ``df`` documents, ``tf`` times in this one, the word adds
    ``w * (10**9 * tf // (1000 * tf + 20 * m))`` where ``w`` is ``1000 * ln((2 * N + 2) / (2 * df + 1))``
    rounded down and ``m`` is ``50 + 50 * n * N // L``. A query's words count once each.

    Equal scores rank by ``doc_id``, NULL last; repeated documents rank one after the other.
    Documents with score 0 are left out, so queries without words, or with words that no
    document or nearly every one holds, may give fewer rows or none. Every row of ``queries``
    is a query of its own, also where ids repeat. Queries are read in
    blocks of bounded size, each held against all documents.
    """
    spark, kind = documents.sparkSession, queries.schema["item_id"].dataType.simpleString()
    result = None
    for block in _query_blocks(queries):
        vocabulary = {w: i for i, w in enumerate(sorted({w for _, words in block for w in words}))}
        postings = stored(count_terms(documents, vocabulary), "search-postings")
        n, total = postings.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
        held = np.zeros(len(vocabulary), np.int64)
        for term, df in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # as many rows as the queries have words
            held[term] = df
        weights = np.array([floor(1000 * log((2 * n + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
        asked = [np.array([vocabulary[w] for w in words], np.int64) for _, words in block]
        asked = [words[weights[words] > 0] for words in asked]
        found = _best(postings, asked, weights, n, total or 0, k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"query long, item_id {kind}")
        part = ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        result = part if result is None else result.unionAll(part)
    if result is None:
        return spark.createDataFrame([], f"item_id {kind}, rank int, doc_id {documents.schema['doc_id'].dataType.simpleString()}, score long")
    return result


def benchmark_matches(spark, data_dir: str) -> DataFrame:
    """The 50 documents that share most with each item of table ``benchmark``."""
    return search(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
