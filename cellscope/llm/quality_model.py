"""A quality classifier: random-indexing word vectors, pooled, then a small network.

Every word slot has a fixed sparse random index vector. A slot's word vector is
the sum of the index vectors of its neighbours over all documents, scaled to
length one. A document is the mean of its word vectors. A network with one hidden
layer turns that into a score, and one temperature, fitted on rows that the
network has not seen, makes the score a calibrated probability.

Word vectors use every document. The network is fitted on at most
``TRAINING_ROWS`` labelled documents, chosen by a hash of their ids.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.common import read
from cellscope.llm.toxicity import fold
from cellscope.llm.word_slots import WordSlots

SLOTS, SIZE, NONZERO = 1 << 14, 32, 4
HIDDEN, EPOCHS, TRAINING_ROWS = 16, 60, 20_000
FOLDS, HELD_OUT_FOLD = 4, 2
THRESHOLD = 0.7

_PIECES = re.compile(r"[^\W\d_]+|\d+|[^\w\s]+|_+")


def _pieces(word: str) -> list[str]:
    """Letters, digits and signs apart; words in capitals also give a piece that says so."""
    found = _PIECES.findall(word)
    return [*found, "capitals"] if len(word) > 2 and word.isupper() else found


def index_vectors(seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the nonzero entries of every slot's index vector."""
    rng = np.random.default_rng(seed)
    return rng.integers(0, SIZE, (NONZERO, SLOTS)), rng.choice([-1.0, 1.0], (NONZERO, SLOTS))


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words, (places, signs) = WordSlots(_pieces, SLOTS), index_vectors()
    sums = np.zeros(SLOTS * SIZE)
    for b in batches:
        for text in b.column("text"):
            slots = words.of(text.as_py())
            for own, other in ((slots[1:], slots[:-1]), (slots[:-1], slots[1:])):
                for place, sign in zip(places, signs):
                    np.add.at(sums, own * SIZE + place[other], sign[other])
    used = np.flatnonzero(sums.reshape(SLOTS, SIZE).any(axis=1))
    columns = sums.reshape(SLOTS, SIZE)[used].astype(np.float32).T
    yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, columns)], ["slot", *(f"v{i}" for i in range(SIZE))])


def word_vectors(documents: DataFrame) -> np.ndarray:
    """Unit vectors of all slots from the ``text`` of every document; a table of fixed size."""
    names = [f"v{i}" for i in range(SIZE)]
    sums = documents.select("text").mapInArrow(_context_sums, "slot long, " + ", ".join(f"{n} float" for n in names))
    table = sums.groupBy("slot").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    vectors = np.zeros((SLOTS, SIZE))
    vectors[table.column("slot").to_numpy()] = np.column_stack([table.column(n).to_numpy() for n in names])
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def forward(x: np.ndarray, network: dict) -> np.ndarray:
    """Log-odds of the network for pooled vectors ``x``."""
    hidden = np.maximum((x - network["mean"]) / network["scale"] @ network["w1"] + network["b1"], 0)
    return hidden @ network["w2"] + network["b2"]


def fit_network(x: np.ndarray, y: np.ndarray, seed: int = 1) -> dict:
    """Fit the two layers with Adam on four fifths of the rows and the temperature on the rest."""
    rng = np.random.default_rng(seed)
    size = x.shape[1]
    net = {"mean": x.mean(axis=0) if len(x) else np.zeros(size), "scale": x.std(axis=0) + 1e-6 if len(x) else np.ones(size)}
    net |= {"w1": rng.normal(0, (2 / size) ** 0.5, (size, HIDDEN)), "b1": np.zeros(HIDDEN), "w2": rng.normal(0, HIDDEN**-0.5, HIDDEN), "b2": 0.0, "temperature": 1.0}
    if len(x) < 5:
        return net | {"w2": np.zeros(HIDDEN)}
    order = rng.permutation(len(x))
    held, used = order[: len(x) // 5], order[len(x) // 5 :]
    names, step = ("w1", "b1", "w2", "b2"), 0
    moments = {n: (np.zeros_like(net[n]), np.zeros_like(net[n])) for n in names}
    for _ in range(EPOCHS):
        rng.shuffle(used)
        for at in range(0, len(used), 256):
            rows = used[at : at + 256]
            z = (x[rows] - net["mean"]) / net["scale"]
            hidden = np.maximum(z @ net["w1"] + net["b1"], 0)
            error = (1 / (1 + np.exp(-np.clip(hidden @ net["w2"] + net["b2"], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, net["w2"]) * (hidden > 0)
            slopes = {"w1": z.T @ back + 1e-3 * net["w1"], "b1": back.sum(axis=0), "w2": hidden.T @ error + 1e-3 * net["w2"], "b2": error.sum()}
            step += 1
            for n in names:
                first, second = moments[n]
                moments[n] = first, second = 0.9 * first + 0.1 * slopes[n], 0.999 * second + 0.001 * slopes[n] ** 2
                net[n] = net[n] - 0.005 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    odds = forward(x[held], net)
    loss = lambda t: np.logaddexp(0, np.where(y[held] == 1, -odds, odds) / t).mean()
    return net | {"temperature": min(np.geomspace(0.25, 8, 61), key=loss)}


def pool(documents: DataFrame, vectors: np.ndarray, network: dict | None = None) -> DataFrame:
    """``documents`` without ``text``, with the pooled ``vector``, or the ``score`` where a network is given."""
    model = documents.sparkSession.sparkContext.broadcast((vectors, network))
    kept = [c for c in documents.columns if c != "text"]
    name, kind = ("vector", "array<float>") if network is None else ("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, (table, net) = WordSlots(_pieces, SLOTS), model.value
        for b in batches:
            pooled = np.zeros((b.num_rows, SIZE), np.float32)
            for i, text in enumerate(b.column("text")):
                slots = words.of(text.as_py())
                if len(slots):  # counts per slot need no row per word
                    pooled[i] = np.bincount(slots, minlength=SLOTS) @ table / len(slots) if len(slots) > SLOTS else table[slots].mean(axis=0)
            if net is None:
                out = pa.FixedSizeListArray.from_arrays(pa.array(pooled.ravel()), SIZE).cast(pa.list_(pa.float32()))
            else:
                out = pa.array(1 / (1 + np.exp(-np.clip(forward(pooled.astype(float), net) / net["temperature"], -30, 30))))
            yield pa.RecordBatch.from_arrays([*(b.column(c) for c in kept), out], [*kept, name])

    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema if f.name != "text"]
    return documents.mapInArrow(run, ", ".join([*schema, f"{name} {kind}"]))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text_id, score``: the probability that each document is good.

    Takes ``doc_id, text`` and ``doc_id, quality``; only texts enter the scores.
    NULL and empty texts pool to zeros and are scored like any other. Without
    labels every score is one half.
    """
    vectors = word_vectors(documents)
    chosen = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "quality").limit(TRAINING_ROWS)
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", "text")
    rows = pool(sample, vectors).toPandas().sort_values("doc_id", kind="stable")
    x = np.stack(rows["vector"].to_list()).astype(float) if len(rows) else np.zeros((0, SIZE))
    network = fit_network(x, rows["quality"].to_numpy())
    return pool(documents.select("doc_id", F.xxhash64("text").alias("text_id"), "text"), vectors, network)


def quality_scores(spark, data_dir: str) -> DataFrame:
    """Quality of every row of table ``documents``; fold 2 of 4 is never learned from."""
    labels = read(spark, data_dir, "labels").where(fold(FOLDS) != HELD_OUT_FOLD)
    scored = score_quality(read(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", (fold(FOLDS) == HELD_OUT_FOLD).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
