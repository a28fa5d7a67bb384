"""Token ids of a corpus in compact binary files.

A file holds the ids of many documents as one sequence, cut into blocks of a
fixed number of ids. Each block is transposed into planes: all lowest bytes
(or bits) of its ids, then all second ones, and so on. Planes are compressed
one by one, and planes of zeros are left out. The end of the file holds an
index of its blocks and documents, so any part can be read alone. A table
beside the files lists them in order.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

MAGIC = b"IDPLANES"
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 24  # a file is closed after the document that takes it over this size
PLANE_BITS = 8

_LEVEL = 3
_CHARS = 1 << 20  # a longer text is tokenized in stretches
_KNOWN_BYTES = 160 << 20  # memory for words tokenized before
_ENTRY_BYTES = 160
_BATCH_IDS = 1 << 21

# Characters that str.split() takes for white space and tokenizers do not.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_MARKS = ".,;:!?)\"'"
_SMALL_LETTERS = re.compile("[a-zß-öø-ÿ]+").fullmatch


def to_planes(ids: np.ndarray, bits: int = PLANE_BITS) -> list[bytes]:
    """The planes of ``bits`` (1 or 8) bits of unsigned 32-bit ids, lowest first."""
    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    if bits == 1:
        planes = np.packbits(np.unpackbits(planes[:, :, None], axis=2, bitorder="little").transpose(0, 2, 1).reshape(32, -1), axis=1)
    return [p.tobytes() for p in planes]


def from_planes(planes: list[bytes | None], n: int, bits: int = PLANE_BITS) -> np.ndarray:
    """The ``n`` ids that :func:`to_planes` took apart; None is a plane of zeros."""
    size = n if bits == 8 else -(-n // 8)
    data = np.array([np.zeros(size, np.uint8) if p is None else np.frombuffer(p, np.uint8) for p in planes])
    if bits == 1:
        data = np.packbits(np.unpackbits(data, axis=1, count=n).reshape(4, 8, n), axis=1, bitorder="little").reshape(4, n)
    return np.ascontiguousarray(data.T).view("<u4").reshape(-1)


class IdFileWriter:
    """Writes documents' ids to an open binary file, block by block."""

    def __init__(self, out, bits: int = PLANE_BITS, block_ids: int = BLOCK_IDS):
        self._out, self._bits, self._block_ids = out, bits, block_ids
        self._packer = zstandard.ZstdCompressor(level=_LEVEL)
        self._waiting: list[np.ndarray] = []
        self._n_waiting = 0
        self._blocks: list[tuple[int, list[int]]] = []
        self.doc_ids: list = []
        self._sizes: list[int] = []
        self.n_ids = 0
        self._at = out.write(MAGIC)

    def add(self, doc_id, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self._sizes.append(len(ids))
        self.n_ids += len(ids)
        self._waiting.append(ids)
        self._n_waiting += len(ids)
        if self._n_waiting >= self._block_ids:
            self._write_blocks(self._n_waiting // self._block_ids * self._block_ids)

    def _write_blocks(self, n: int) -> None:
        ids = np.concatenate(self._waiting)
        for start in range(0, n, self._block_ids):
            packed = [self._packer.compress(p) if any(p) else b"" for p in to_planes(ids[start : min(start + self._block_ids, n)], self._bits)]
            self._blocks.append((self._at, [len(p) for p in packed]))
            self._at += self._out.write(b"".join(packed))
        self._waiting, self._n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        """Write what is left and the index, and close the file."""
        if self._n_waiting:
            self._write_blocks(self._n_waiting)
        index = {"bits": self._bits, "block_ids": self._block_ids, "n_ids": self.n_ids, "blocks": self._blocks, "doc_ids": self.doc_ids, "sizes": self._sizes}
        packed = self._packer.compress(json.dumps(index).encode())
        self._out.write(packed + struct.pack("<Q", len(packed)) + MAGIC)
        self._out.close()


class IdFile:
    """Reads any part of a file of ids through its index."""

    def __init__(self, file, size: int):
        self._file, self._unpacker = file, zstandard.ZstdDecompressor()
        tail = self._read(size - 16, 16)
        if self._read(0, len(MAGIC)) != MAGIC or tail[8:] != MAGIC:
            raise ValueError("not a complete file of token ids")
        (length,) = struct.unpack("<Q", tail[:8])
        index = json.loads(self._unpacker.decompress(self._read(size - 16 - length, length)))
        self._bits, self._block_ids, self._blocks = index["bits"], index["block_ids"], index["blocks"]
        self.n_ids, self.doc_ids, self.sizes = index["n_ids"], index["doc_ids"], index["sizes"]

    def _read(self, at: int, n: int) -> bytes:
        self._file.seek(at)
        return self._file.read(n)

    def block(self, number: int) -> np.ndarray:
        at, sizes = self._blocks[number]
        data, planes = self._read(at, sum(sizes)), []
        for size in sizes:
            planes.append(self._unpacker.decompress(data[:size]) if size else None)
            data = data[size:]
        return from_planes(planes, min(self._block_ids, self.n_ids - number * self._block_ids), self._bits)

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` to ``end`` in the file."""
        first = start // self._block_ids
        blocks = [self.block(i) for i in range(first, -(-end // self._block_ids))]
        return np.concatenate([np.zeros(0, "<u4"), *blocks])[start - first * self._block_ids :][: end - start]

    def documents(self) -> Iterator[tuple[object, int, np.ndarray]]:
        """Each document's id, place and ids, reading every block once."""
        held, begin, place = np.zeros(0, "<u4"), 0, 0
        number = 0
        for doc_id, size in zip(self.doc_ids, self.sizes):
            parts = [held[place - begin :]]
            have = len(parts[0])
            while have < size:
                parts.append(self.block(number))
                have, number = have + len(parts[-1]), number + 1
            held, begin = np.concatenate(parts), place
            yield doc_id, place, held[:size]
            place += size


def _byte_letters() -> dict[int, str]:
    """The letter by which a byte-level model names each byte: its own where
    that is visible, else one from code point 256 on."""
    hidden = [b for b in range(256) if b < 0x21 or 0x7F <= b < 0xA1 or b == 0xAD]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


class TextEncoder:
    """Tokenizes whole texts with a byte-level tokenizer that lower-cases them
    and keeps words, marks and white space apart, remembering words that come
    again.

    Special tokens are ordinary text.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._letters = _byte_letters()
        self._known: dict[str, bytes] = {}
        self._size = 0

    def _encoded(self, text: str) -> bytes:
        """The ids of a text. The model alone takes words of small letters,
        which is quicker."""
        if _SMALL_LETTERS(text):
            ids = [t.id for t in self._model.tokenize(text.encode().decode("latin-1").translate(self._letters))]
        else:
            ids = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def _piece(self, text: str) -> bytes:
        found = self._known.get(text)
        if found is None:
            found = self._known[text] = self._encoded(text)
        return found

    def _words(self, words: list[str]) -> bytes:
        known = self._known
        new, before = set(words).difference(known), len(known)
        for word in new:
            plain = word.lower() if word.isascii() else word
            stem = plain.rstrip(_MARKS)
            if stem != plain and stem[-1:].isascii() and stem[-1:].isalnum():
                known[word] = self._piece(stem) + self._piece(plain[len(stem) :])
            else:
                known[word] = self._piece(plain)
        ids = b"".join(map(known.__getitem__, words))
        self._size += sum(map(len, new)) + _ENTRY_BYTES * (len(known) - before)
        if self._size > _KNOWN_BYTES:
            known.clear()
            self._size = 0
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text as unsigned 32-bit integers."""
        if any(c in text for c in _SEPARATORS):
            return np.frombuffer(self._encoded(text), dtype="<u4")
        parts, start = [], 0
        while start < len(text):
            end = text.find(" ", start + _CHARS)
            end = len(text) if end < 0 else end
            parts.append(self._words(text[start:end].split()))
            start = end
        return np.frombuffer(b"".join(parts), dtype="<u4")


@lru_cache(maxsize=1)
def _encoder(definition: str) -> TextEncoder:
    """One encoder for all tasks of a worker, which has one core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(definition)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    end_id: int | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    bits: int = PLANE_BITS,
) -> None:
    """Tokenize all documents and write their ids to ``folder``, in ascending
    order of their ids.

    ``folder`` is a URI that all executors reach and must not hold an index
    yet; ``tokenizer`` is the JSON text that defines it. ``end_id`` is added
    after each document. Files are named for the attempt that wrote them, and
    ``<folder>/index`` lists those that count, so a task that runs again
    leaves no document out or twice. A null text counts as empty. Documents
    that share an id, or have none, are all kept; those without come first.
    Other columns are not read; an empty table gives an empty index.
    """

    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        encoder = _encoder(shared.value)
        after = np.array([] if end_id is None else [end_id], dtype="<u4")
        number, out, done = 0, None, []

        def close() -> None:
            out.close()
            done.append((name, context.partitionId(), number, len(out.doc_ids), out.n_ids))

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if out is None:
                    name = f"{context.partitionId():06d}-{number:05d}-{context.taskAttemptId()}.ids"
                    out = IdFileWriter(store.open_output_stream(f"{path}/{name}"), bits)
                out.add(doc_id, np.concatenate([encoder.encode(text.as_py()), after]))
                if out.n_ids >= FILE_IDS:
                    close()
                    number, out = number + 1, None
        if out is not None:
            close()
        columns = list(zip(*done)) or [[]] * 5
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()))],
            names=["file", "part", "number", "n_docs", "n_ids"],
        )

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    written = ordered.mapInArrow(write, "file string, part long, number long, n_docs long, n_ids long")
    written.write.mode("errorifexists").parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents in a folder of token files: ``doc_id``, ``start`` (the
    ids of all documents before it), ``n_tokens`` and ``ids`` (packed
    little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            doc_ids, starts, ids = zip(*rows)
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(doc_ids, pa.int64()),
                "start": pa.array(starts, pa.int64()),
                "n_tokens": pa.array([len(i) for i in ids], pa.int64()),
                "ids": pa.array([i.tobytes() for i in ids], pa.binary()),
            })

        for batch in batches:
            for name, before in zip(*(c.to_pylist() for c in batch.columns)):
                rows, size = [], 0
                with store.open_input_file(f"{path}/{name}") as file:
                    for doc_id, place, ids in IdFile(file, file.size()).documents():
                        rows.append((doc_id, before + place, ids))
                        size += len(ids)
                        if size >= _BATCH_IDS:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    # One row for each file.
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    index = spark.read.parquet(f"{folder}/index")
    starts = index.select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("before"))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return starts.repartition(tasks, "file").mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
