"""Token ids in Arrow files that give random access without copying.

Documents are encoded in ascending order of their ids, each followed by an end
token, and their ids run on through sequences of equal length. A file is an Arrow
IPC file whose record batches hold two fixed-size-list columns: ``ids``, and a
``mask`` of bits that are true for tokens and false for padding. All
batches but a file's last have the same number of sequences, so sequence ``i`` is
found by a division and read from a memory map as it lies there. Next to it,
``<part>.docs.arrow`` lists the documents of the file with their token counts.

Tasks write to the shared folder through Arrow's file systems. A repeated task
writes the same bytes under a name of its own and renames the file at the end.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellscope.llm.common import read, stored
from cellscope.session import output_dir

LENGTH, PER_BATCH = 2048, 256
END = 0
# Chunks that a Python worker remembers, about 200 bytes each.
REMEMBERED = 1_000_000

_BLANK_RUN = re.compile(r" (?:\s|\Z)")


class Encoder:
    """Encodes whole texts, remembering the ids of chunks already seen.

    The vocabulary splits a text before every space that a visible character
    follows, and encodes the pieces on their own. So a text cut there gives the same
    ids, and frequent chunks need encoding once. Names of special tokens inside
    a text are ordinary text.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.kind = np.dtype(np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32)
        self.known: dict[str, bytes] = {}  # by chunk, without the space that comes before it

    def _fresh(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.kind).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as bytes of the encoder's number type."""
        first, *chunks = text.split(" ")
        if _BLANK_RUN.search(text):  # white space stays with what stands before it
            whole = [first]
            for c in chunks:
                if c and not c[0].isspace():
                    whole.append(c)
                else:
                    whole[-1] += " " + c
            first, *chunks = whole
        ids = list(map(self.known.get, chunks))
        if None in ids:
            new = list({c for c, found in zip(chunks, ids) if found is None})
            fresh = dict(zip(new, self._fresh([" " + c for c in new])))
            ids = [fresh[c] if found is None else found for c, found in zip(chunks, ids)]
            if len(self.known) > REMEMBERED:
                self.known.clear()
            self.known.update(fresh)
        return b"".join([*self._fresh([first]), *ids])


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The encoder of a Python worker, kept for the tasks that follow on it."""
    return Encoder(definition)


def arrow_uri(path: str) -> str:
    """The name under which Arrow knows a folder that Hadoop calls ``s3a://`` or ``s3n://``; others keep theirs."""
    return re.sub(r"^s3[an]://", "s3://", path)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(arrow_uri(path))


class SequenceWriter:
    """Writes a stream of ids as sequences of ``length``, padding the last one."""

    def __init__(self, sink, kind: np.dtype, length: int) -> None:
        self.kind, self.length, self.ids, self.held = kind, length, [], 0
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(kind), length)), ("mask", pa.list_(pa.bool_(), length))])
        self.writer = pa.ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        """Append one document's ids."""
        self.ids.append(ids)
        self.held += len(ids)
        full = self.held // (self.length * PER_BATCH) * self.length * PER_BATCH
        if full:
            ids = np.concatenate(self.ids)
            self._write(ids[:full])
            self.ids, self.held = [ids[full:]], len(ids) - full

    def _write(self, ids: np.ndarray) -> None:
        for at in range(0, len(ids), self.length * PER_BATCH):
            part = ids[at : at + self.length * PER_BATCH]
            gap = -len(part) % self.length
            mask = np.arange(len(part) + gap) < len(part)
            part = np.concatenate([part, np.zeros(gap, self.kind)])
            arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (part, mask)]
            self.writer.write_batch(pa.record_batch(arrays, schema=self.schema))

    def close(self) -> None:
        """Write what is left."""
        if self.held:
            self._write(np.concatenate(self.ids))
        self.writer.close()


def write_tokens(documents: DataFrame, tokenizer_file: str, target: str, length: int = LENGTH) -> DataFrame:
    """Encode ``doc_id, text`` into files below ``target``; returns ``part, path, n_ids``, one row per file.

    Files follow each other in ascending order of ``doc_id`` (NULL first). NULL
    texts are empty and consist of their end token. Repeated rows stay repeated.
    Ids take two bytes if the vocabulary allows it, else four.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are the unit of parallel work
        encode, kind = encoder(definition.value).encode, encoder(definition.value).kind
        part = TaskContext.get().partitionId()
        files, folder = _open(target)
        files.create_dir(folder, recursive=True)
        name, own = f"{folder}/part-{part:06d}", f"{folder}/writing-{uuid.uuid4().hex}"
        end, total = np.array([END], kind).tobytes(), 0
        docs_schema = pa.schema([("doc_id", first.schema.field("doc_id").type), ("n_tokens", pa.int64())])
        with files.open_output_stream(f"{own}.arrow") as sink, files.open_output_stream(f"{own}.docs.arrow") as listed:
            sequences, index = SequenceWriter(sink, kind, length), pa.ipc.new_file(listed, docs_schema)
            for b in chain([first], batches):
                sizes = []
                for text in b.column("text"):
                    ids = np.frombuffer(encode(text.as_py() or "") + end, kind)
                    sequences.add(ids)
                    sizes.append(len(ids))
                index.write_batch(pa.record_batch([b.column("doc_id"), pa.array(sizes, pa.int64())], schema=docs_schema))
                total += sum(sizes)
            sequences.close()
            index.close()
        for ending in (".docs.arrow", ".arrow"):
            files.move(own + ending, name + ending)
        yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([f"{target}/part-{part:06d}"]), pa.array([total])], ["part", "path", "n_ids"])

    # How a text begins splits the rows of an id that very many share; the order stays that of id and text.
    ranges = documents.select("doc_id", "text").repartitionByRange("doc_id", F.substring("text", 1, 64))
    ordered = ranges.sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(run, "part long, path string, n_ids long")


def sequence(path: str, number: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of one sequence of a local file; the ids are a view of the mapped file."""
    with pa.memory_map(path) as source:
        batch = pa.ipc.open_file(source).get_batch(number // PER_BATCH)
        at = number % PER_BATCH
        return batch.column("ids")[at].values.to_numpy(zero_copy_only=True), batch.column("mask")[at].values.to_numpy(zero_copy_only=False)


def read_documents(path: str) -> Iterator[tuple[object, np.ndarray]]:
    """Every document of a file (named without its ending) as its id and token ids, the end token included."""
    files, name = _open(path)
    local = isinstance(files, fs.LocalFileSystem)
    source = lambda ending: pa.memory_map(name + ending) if local else files.open_input_file(name + ending)
    with source(".arrow") as data, source(".docs.arrow") as listed:
        sequences, index = pa.ipc.open_file(data), pa.ipc.open_file(listed)

        ids = (sequences.get_batch(i).column("ids").flatten().to_numpy() for i in range(sequences.num_record_batches))
        held = np.empty(0, np.uint16)
        for i in range(index.num_record_batches):
            batch = index.get_batch(i)
            for doc, size in zip(batch.column("doc_id").to_pylist(), batch.column("n_tokens").to_pylist()):
                pieces, missing = [], size
                while missing:
                    held = held if len(held) else next(ids)
                    pieces.append(held[:missing])
                    held, missing = held[missing:], missing - len(pieces[-1])
                yield doc, pieces[0] if len(pieces) == 1 else np.concatenate(pieces)


def read_tokens(spark: SparkSession, parts: DataFrame, id_type: str = "long") -> DataFrame:
    """Per document ``doc_id, start, n_tokens, ids_crc32``, read back from written files.

    ``start`` counts the ids of all documents before it in all files. ``parts`` is
    what :func:`write_tokens` returned: one row per file, few enough for the driver.
    """
    starts, total = [], 0
    for r in parts.orderBy("part").collect():
        starts.append((r.path, total))
        total += r.n_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for path, start in zip(b.column("path").to_pylist(), b.column("start").to_pylist()):
                rows = []
                for doc, ids in read_documents(path):
                    rows.append((doc, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                    if len(rows) == 10_000:
                        yield table(rows)
                        rows = []
                yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], schema=pa.schema(list(zip(names, [kind, *[pa.int64()] * 3]))))

    names, kind = ["doc_id", "start", "n_tokens", "ids_crc32"], pa.string() if id_type == "string" else pa.int64()
    files = spark.createDataFrame(starts, "path string, start long").repartition(max(1, len(starts)))
    return files.mapInArrow(run, f"doc_id {'string' if id_type == 'string' else 'long'}, start long, n_tokens long, ids_crc32 long")


def token_index(spark, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode table ``documents`` into token files and list every document as read back from them."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    target = output_dir(spark, "llm", "token-files", unique=True)
    parts = stored(write_tokens(read(spark, data_dir, "documents"), tokenizer_file, target), "token-parts")
    return read_tokens(spark, parts)
