"""Periodic runs of words: stretches in which the same few words come again and again.

A document's words are numbered, and its factors of 1, 2, 4, 8, ... words get
names that are equal exactly for equal factors (the dictionary of basic factors);
each name is made from the names of its two halves. Where a factor comes again
within twice its length, and once more after the same distance, the occurrences
form an arithmetic progression whose step is proposed as a period. The proposal
is extended to both sides by comparing factors of falling lengths, and proposals
that extend to the same run are merged.

A run of period ``q`` has ``4 * q`` words at least. Some factor of ``q`` to
``2 * q`` words then occurs three times in it at distance ``q``, and never
closer, so every run is proposed with its smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.common import read

LEAST_WORDS, LEAST_PERIODS = 6, 4
# Words of neighbouring documents that are searched together.
TOGETHER = 100_000
RUNS = "array<struct<start: long, length: long, period: long>>"


def basic_factors(words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Per power of two: the names of all factors, and positions with the next occurrence of the same factor.

    A factor that occurs once has name -1. Longer factors around it occur once as
    well, so only repeated ones are carried on; the names end where nothing repeats.
    """
    at, keys, size = np.arange(len(words)), words.astype(np.int64), 1
    while len(at):
        order = np.argsort(keys, kind="stable")
        at, keys = at[order], keys[order]
        again = keys[1:] == keys[:-1]
        if not again.any():
            return
        repeated = np.r_[again, False] | np.r_[False, again]
        names = np.full(len(words), -1)
        names[at] = np.where(repeated, np.cumsum(np.r_[True, ~again]), -1)
        yield names, at[:-1][again], at[1:][again]
        at = np.flatnonzero(names[: max(len(words) - size, 0)] >= 0)
        at = at[names[at + size] >= 0]
        keys = names[at] * (len(words) + 1) + names[at + size]
        size *= 2


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """Rows ``start, length, period`` of all runs in an array of word numbers, by start, then period."""
    levels, proposed = [], []
    for names, here, after in basic_factors(words):
        size = 1 << len(levels)
        levels.append(names)
        step = np.zeros(len(words), np.int64)
        step[here] = after - here
        here = here[(after - here <= 2 * size) & (step[after] == after - here)]
        proposed.append(np.stack([step[here], here], axis=1))
    if not proposed or not sum(map(len, proposed)):
        return np.empty((0, 3), np.int64)
    period, start = np.unique(np.concatenate(proposed), axis=0).T
    first = np.r_[True, (period[1:] != period[:-1]) | (start[1:] != start[:-1] + 1)]  # neighbours extend to the same run
    period, start = period[first], start[first]
    end = start.copy()  # words start to end equal those a period later
    for k in range(len(levels) - 1, -1, -1):
        size, names = 1 << k, np.r_[levels[k], -1]
        a, b = names[np.minimum(end, len(words))], names[np.minimum(end + period, len(words))]
        end = np.where((a == b) & (a >= 0), end + size, end)
        a, b = names[start - size], names[start - size + period]
        start = np.where((start >= size) & (a == b) & (a >= 0), start - size, start)
    runs = np.unique(np.stack([start, end - start + period, period], axis=1), axis=0)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[:, 2])]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def runs_of_documents(documents: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each document, given as a list of words.

    The documents are searched as one, each followed by a number that no word has, which ends every run.
    """
    numbers: dict[bytes, int] = {}
    joined = [np.array([*(numbers.setdefault(w, len(numbers)) for w in words), -1 - i], np.int64) for i, words in enumerate(documents)]
    starts = np.cumsum([0, *map(len, joined)])
    runs = periodic_runs(np.concatenate(joined))
    cuts = np.searchsorted(runs[:, 0], starts)
    return [runs[a:b] - [start, 0, 0] for a, b, start in zip(cuts, cuts[1:], starts)]


def _together(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of texts, in lists of texts with about ``TOGETHER`` words; a longer text stays whole."""
    held, size = [], 0
    for text in texts:
        held.append((text.as_py() or b"").split())
        size += len(held[-1])
        if size >= TOGETHER:
            yield held
            held, size = [], 0
    if held:
        yield held


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, with the first period of every run alone."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)])


def find_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``doc_id, text``; other columns are ignored.

    ``runs`` lists ``start, length, period`` in words from 0 on, by start, then
    period. A run has at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` times
    its smallest period, and no neighbouring word continues it. ``collapsed`` is
    the text with one period of each run, its words joined by single spaces.
    Words end at ASCII white space. NULL, empty and blank texts have no words, no runs
    and an empty ``collapsed``; repeated rows stay. A task needs memory in
    proportion to the longest text it meets.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, found, texts = [], [], []
            for words in _together(b.column("text")):
                for own, runs in zip(words, runs_of_documents(words)):
                    sizes.append(len(own))
                    found.append(runs)
                    texts.append(collapse(own, runs))
            fields = [pa.array(column) for column in np.concatenate([np.empty((0, 3), np.int64), *found]).T]
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            runs = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
            columns = [b.column("doc_id"), pa.array(sizes, pa.int64()), runs, pa.array(texts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    rows = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"doc_id {kind}, n_words long, runs {RUNS}, collapsed binary")
    return found.withColumn("collapsed", F.col("collapsed").cast("string"))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document of :func:`find_runs` its longest run and digests of all runs and of the collapsed text.

    Ties for the longest run go to the smallest start, then the smallest period.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("short"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    rows = found.select("*", longest.alias("_top"))
    return rows.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("_top.before")).alias("start"),
        F.col("_top.length").alias("length"),
        (-F.col("_top.short")).alias("period"),
        F.expr("(1000 * _top.length) div -_top.short").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_runs(spark, data_dir: str) -> DataFrame:
    """Digests of the periodic runs in every row of table ``documents``, as the texts are."""
    return run_digests(find_runs(read(spark, data_dir, "documents")))
