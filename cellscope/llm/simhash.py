"""Groups of near-identical documents by SimHash, linked through a Gray-order index.

Two documents are linked when their 64-bit fingerprints differ in a few bits at
most; groups are the connected components. Equal fingerprints are merged first,
so copies cost nothing further. Fingerprints are then routed so that any two that
may be linked meet: with ``distance + 2`` blocks of bits, they agree on two whole
blocks. What meets is indexed (:func:`near`): sorted by Gray rank, neighbours
share most bits; runs of neighbours form nodes that keep the bits all their
members share, runs of nodes form upper nodes, and pairs of nodes whose shared
bits already differ too much are dropped with all their members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.common import read, stored
from cellscope.llm.components import connected_components

SHINGLE, DISTANCE = 3, 2
FANOUT, CHUNK = 16, 8192


def fingerprint(text: bytes | None, size: int = SHINGLE) -> int:
    """SimHash of a text's word shingles; 0 without words.

    Only A-Z are lower-cased and words end at ASCII white space. A bit is set
    when more than half of the shingle hashes have it.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    if len(found) < size:
        size = len(found)
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate(([0], ends[: len(found) - size] + 1))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[size - 1 :].tolist())), np.uint64, len(starts)
    )
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 65536):
        counts += np.unpackbits(hashes[part : part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(documents: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``text_id`` (a hash of the text) and ``print``, the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            prints = np.fromiter((fingerprint(t.as_py(), size) for t in b.column("text")), np.uint64, b.num_rows)
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("text_id"), pa.array(prints.view(np.int64))], ["doc_id", "text_id", "print"])

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_id"), F.col("text").cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, text_id long, print long")


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Position of each number in the order of the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def _product(starts_a, sizes_a, starts_b, sizes_b) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of members for many pairs of ranges."""
    n = sizes_a * sizes_b
    pair = np.repeat(np.arange(len(n)), n)
    at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return starts_a[pair] + at // sizes_b[pair], starts_b[pair] + at % sizes_b[pair]


def near(group: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in the same group whose fingerprints differ in at most ``distance`` bits.

    ``group`` ascends and ``prints`` ascend by Gray rank inside a group. Each
    level holds, per node, the bits set in all members and in any member.
    """
    levels = [(group, prints, prints, None)]
    while True:
        g, every, some, _ = levels[-1]
        first = np.flatnonzero(np.r_[True, g[1:] != g[:-1]])
        inside = np.arange(len(g)) - np.repeat(first, np.diff(np.r_[first, len(g)]))
        starts = np.flatnonzero(inside % FANOUT == 0)
        levels.append((g[starts], np.bitwise_and.reduceat(every, starts), np.bitwise_or.reduceat(some, starts), (starts, np.diff(np.r_[starts, len(g)]))))
        if len(starts) == len(first):
            break

    def descend(level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for at in range(0, len(a), CHUNK):
            i, j = a[at : at + CHUNK], b[at : at + CHUNK]
            starts, sizes = levels[level][3]
            i, j = _product(starts[i], sizes[i], starts[j], sizes[j])
            keep = i <= j if level > 1 else i < j
            i, j = i[keep], j[keep]
            _, every, some, _ = levels[level - 1]
            shared = ~((every[i] ^ some[i]) | (every[j] ^ some[j]))
            keep = np.bitwise_count((every[i] ^ every[j]) & shared) <= distance
            if level == 1:
                yield i[keep], j[keep]
            else:
                yield from descend(level - 1, i[keep], j[keep])

    top = np.flatnonzero(np.unique(group, return_counts=True)[1] > 1)  # one top node per group; groups of one have no pairs
    yield from descend(len(levels) - 1, top, top)


def unite(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of every pair in ``root``, an array that points each position to its tree's smallest."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def _links(distance: int):
    """Per routed group, links that connect whatever is near: at most one per fingerprint."""

    def solve(group: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((gray_rank(prints), group))
        group, prints = group[order], prints[order]
        root = np.arange(len(prints))
        for i, j in near(group, prints, distance):
            unite(root, i, j)
        linked = np.flatnonzero(root != np.arange(len(root)))
        ends = [pa.array(x.view(np.int64)) for x in (prints[linked], prints[root[linked]])]
        return pa.RecordBatch.from_arrays(ends, ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.empty(0, np.int64)] * 2 + [np.empty(0, np.uint64)]
        for b in batches:
            new = [b.column(0).to_numpy(), b.column(1).to_numpy(), b.column(2).to_numpy().view(np.uint64)]
            held = [np.concatenate(x) for x in zip(held, new)]
            changes = np.flatnonzero((held[0][1:] != held[0][:-1]) | (held[1][1:] != held[1][:-1])) + 1
            if len(changes):  # the last group may go on in the next batch
                group = np.zeros(changes[-1], np.int64)
                group[changes[:-1]] = 1
                yield solve(np.cumsum(group), held[2][: changes[-1]])
                held = [x[changes[-1] :] for x in held]
        if len(held[2]):
            yield solve(np.zeros(len(held[2]), np.int64), held[2])

    return run


def near_links(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints ``print`` within ``distance`` bits of each other."""
    blocks = distance + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    bits = [(1 << edges[i + 1]) - (1 << edges[i]) for i in range(blocks)]
    masks = [bits[i] | bits[j] for i, j in combinations(range(blocks), 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    routes = F.array(*[F.struct(F.lit(n).cast("long").alias("route"), F.col("print").bitwiseAND(F.lit(m)).alias("key")) for n, m in enumerate(signed)])
    routed = prints.select("print", F.explode(routes).alias("r")).select("r.route", "r.key", "print")
    return routed.repartition("route", "key").sortWithinPartitions("route", "key").mapInArrow(_links(distance), "a long, b long")


def near_groups(documents: DataFrame, size: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """Fingerprint and group of every document.

    Takes ``doc_id, text``; returns ``doc_id, text_id, print, root, component_id``.
    ``root`` is the smallest fingerprint of the group and tells groups apart;
    ``component_id`` is its smallest ``doc_id``, which groups share where documents
    share an id or have none. Texts without words have
    fingerprint 0 and are linked like any other. A NULL ``doc_id`` belongs to a
    group but never names one, unless the group has no other. Repeated rows stay.
    """
    prints = stored(fingerprints(documents, size), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct, distance))
    linked = roots.join(distinct, F.col("node") == F.col("print")).select("node", "root", "first")
    least = linked.groupBy("root").agg(F.min("first").alias("least"))
    named = linked.join(least, "root").select(F.col("node").alias("print"), "root", "least")
    groups = distinct.join(named, "print", "left").select("print", F.coalesce("root", "print").alias("root"), F.coalesce("least", "first").alias("component_id"))
    return prints.join(groups, "print").select("doc_id", "text_id", "print", "root", "component_id")


def near_duplicate_groups(spark, data_dir: str) -> DataFrame:
    """Fingerprint (hexadecimal) and near-duplicate group of every row of table ``documents``."""
    groups = near_groups(read(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
