"""Long passages that occur more than once, found by refining buckets of equal strings.

A string of ``length`` bytes repeats when it starts at two places, in two documents
or in one. All places where such a string may start are put into buckets of equal
strings, as in suffix sorting by bucket-pointer refinement: names of short strings
are combined with the names at later offsets into names of strings twice as long,
and these again. A place alone in its bucket cannot repeat and leaves; the others are refined.

Neighbouring places move together as long as they can. Of the short strings within
``width`` bytes of a place, the one with the smallest name is its anchor; equal
strings have the same anchor, and the places that share one form a span.
A span is put into the bucket of the bytes that all its strings contain. If the bytes
around a whole span occur twice as well, all its strings repeat. Only spans whose
buckets hold different surroundings, which lie at the edges of repeated passages, are
refined with a smaller ``width``, down to single places.

Tasks name the places where the text lies, and only names are shuffled. The
texts are laid out once in buckets by row, so that what is found joins them in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellscope.llm.common import read, stored
from cellscope.session import output_dir

LENGTH = 400
# Bytes of text that are named together, and bytes of text in one bucket of the layout.
TOGETHER, BUCKET_BYTES = 1 << 18, 1 << 29
# Shortest strings: up to 16 bytes choose the anchors, up to 64 make up longer names.
ANCHOR, GRAM = 16, 64

_PLACE = np.uint64((1 << 24) - 1)
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
PLACES = "row long, bucket long, core long, wide long, first long, last long"


def combined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Names of strings made of two parts with the given names."""
    name = left * _LEFT + right * _RIGHT
    return name ^ (name >> np.uint64(32))


def widths(length: int) -> list[int]:
    """Widths of the spans from round to round: powers of two that leave a third of a string in common, then 1."""
    widest = 1 << (max(length * 2 // 3, 1).bit_length() - 1)
    return sorted({widest, max(widest // 16, 1), 1}, reverse=True)


def spans(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int, width: int) -> tuple[np.ndarray, ...]:
    """``first, last, core, wide`` of every span in pieces of ``text`` that begin at ``starts`` and end before ``ends``.

    Every place from which ``length`` bytes fit into its piece is in one span.
    """
    common = length - width + 1
    size, names = 1, combined(text.astype(np.uint64) + np.uint64(1), _RIGHT)
    chosen = names
    while 2 * size <= min(common, GRAM):
        names = combined(names[:-size], names[size:])
        size *= 2
        if size <= ANCHOR:
            chosen = names
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends - length + 1, -1)
    places = np.flatnonzero(np.cumsum(edge)[:-1] > 0)
    anchors = (chosen & ~_PLACE) | np.arange(len(chosen), dtype=np.uint64)
    reach = 1
    while reach < width:
        anchors = np.minimum(anchors[:-reach], anchors[reach:])
        reach *= 2
    at = (anchors[places] & _PLACE).astype(np.int64)
    change = np.flatnonzero(at[1:] != at[:-1]) + 1
    first, last = places[np.concatenate(([0], change))], places[np.concatenate((change - 1, [len(places) - 1]))]

    def named(at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        name = sizes.astype(np.uint64)
        for offset in range(0, int(sizes.max()), size):
            name = combined(name, names[at + np.minimum(offset, sizes - size)])
        return name.view(np.int64)

    core = named(at[np.concatenate(([0], change))], np.full(len(first), common))
    return first, last, core, core if width == 1 else named(first, last - first + length)


def _pieces(batch: pa.RecordBatch, length: int) -> Iterator[tuple[int, int, int, bytes]]:
    """``row, bucket, offset, bytes`` of every stretch of text whose places are to be named, cut where it is very long."""
    ranges = batch.column("places").to_pylist() if "places" in batch.schema.names else None
    for i, row in enumerate(batch.column("row").to_pylist()):
        text = batch.column("text")[i].as_buffer()
        text = memoryview(text) if text is not None else b""
        for part in ranges[i] if ranges else [{"first": 0, "last": len(text) - length, "bucket": 0}]:
            for first in range(part["first"], part["last"] + 1, TOGETHER):
                last = min(part["last"], first + TOGETHER - 1)
                yield row, part["bucket"], first, text[first : last + length]


def name_places(texts: DataFrame, length: int, width: int) -> DataFrame:
    """The spans of all texts (``row, text``), or of their ``places`` if that column is there."""

    def named(pieces: list[tuple]) -> pa.RecordBatch:
        row, bucket, offset, parts = zip(*pieces)
        row, bucket, offset = (np.array(x, np.int64) for x in (row, bucket, offset))
        ends = np.cumsum([len(p) for p in parts])
        starts = np.concatenate(([0], ends[:-1]))
        first, last, core, wide = spans(np.frombuffer(b"".join(parts), np.uint8), starts, ends, length, width)
        piece = np.searchsorted(starts, first, side="right") - 1
        shift = offset[piece] - starts[piece]
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (row[piece], bucket[piece], core, wide, first + shift, last + shift)], ["row", "bucket", "core", "wide", "first", "last"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            held, size = [], 0
            for piece in _pieces(b, length):
                held.append(piece)
                size += len(piece[3])
                if size >= TOGETHER:
                    yield named(held)
                    held, size = [], 0
            if held:
                yield named(held)

    return texts.mapInArrow(run, PLACES)


def laid_out(documents: DataFrame) -> DataFrame:
    """``doc_id, text`` with a number ``row``, written in buckets by that number, so that joins on it leave the texts in place."""
    spark = documents.sparkSession
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("binary").alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    name = f"texts_{uuid.uuid4().hex}"
    writer = rows.repartition(buckets, "row").write.bucketBy(buckets, "row").options(compression="zstd", path=output_dir(spark, "llm", name))
    writer.saveAsTable(name)
    return spark.table(name)


def repeated_places(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``row, first, last``: ranges of places in ``texts`` (``row, text``) where a string of ``length`` bytes starts that also starts elsewhere."""
    found, looked_at = None, texts.select("row", "text")
    for width in widths(length):
        named = name_places(looked_at, length, width)
        shared = named.groupBy("bucket", "core").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        shared = stored(shared, "shared-buckets")  # a join of stored tables can be split where one bucket is large
        named = stored(named.join(shared, ["bucket", "core"], "left_semi"), "shared-places")
        alike = named.groupBy("bucket", "core", "wide").agg(F.count("*").alias("n"), F.min(F.struct("row", "first", "last")).alias("one"))
        alike = stored(alike, "surroundings")
        repeated = named.join(alike.where("n > 1"), ["bucket", "core", "wide"], "left_semi").select("row", "first", "last")
        found = repeated if found is None else found.unionAll(repeated)
        if width > 1:
            # One span for all with the same surroundings stands for them against the others of its bucket.
            differing = stored(alike.groupBy("bucket", "core").agg(F.count("*").alias("n")).where("n > 1").drop("n"), "mixed-buckets")
            left = alike.join(differing, ["bucket", "core"], "left_semi").select("one.row", F.struct("one.first", "one.last", F.col("core").alias("bucket")).alias("p"))
            places = left.groupBy("row").agg(F.collect_list("p").alias("places"))
            looked_at = texts.select("row", "text").join(places.hint("shuffle_hash"), "row")
    return found


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` for every row of ``doc_id, text``; other columns are ignored.

    A byte is removed if any string of ``length`` bytes that covers it also starts
    anywhere else, in the same document or another; overlapping occurrences count.
    ``removed`` lists the longest removed runs as ``start, end`` (exclusive), ``kept`` holds the
    other bytes, which may begin inside a character. All copies of a passage go, the
    first one too. NULL and empty texts, and those shorter than ``length``, keep all they have;
    repeated rows are documents of their own.
    """
    texts = laid_out(documents)
    found = repeated_places(texts, length).groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias("places"))
    joined = texts.join(found.hint("shuffle_hash"), "row", "left").select("doc_id", "text", "places")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sizes, removed, kept = [], [], []
            for text, places in zip(b.column("text"), b.column("places")):
                text, places = text.as_py() or b"", places.values
                cuts = []
                if places is not None and len(places):
                    first, last = (places.field(n).to_numpy() for n in ("first", "last"))
                    order = np.argsort(first)
                    first, end = first[order], np.maximum.accumulate(last[order] + length)
                    apart = np.flatnonzero(first[1:] > end[:-1])
                    cuts = list(zip(first[np.concatenate(([0], apart + 1))].tolist(), end[np.concatenate((apart, [len(end) - 1]))].tolist()))
                edges = [0, *(x for cut in cuts for x in cut), len(text)]
                sizes.append(len(text))
                removed.append([{"start": a, "end": e} for a, e in cuts])
                kept.append(b"".join([text[a:e] for a, e in zip(edges[::2], edges[1::2])]))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            columns = [b.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, kind), pa.array(kept, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    kind = joined.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(run, f"doc_id {kind}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")


def repeat_removal(spark, data_dir: str) -> DataFrame:
    """What removing repeated passages leaves of every row of table ``documents``, as sizes and a digest."""
    rows = remove_repeats(read(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r.end - r.start)
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
