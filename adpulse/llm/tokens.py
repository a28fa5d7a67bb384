"""Byte-level BPE encoding and decoding of whole texts.

A text is split by the tokenizer's pattern and each piece is merged on its
own. A segment tree over the bytes of a piece holds the rank of each pair of
live neighbours, so its root names the leftmost pair of the least rank; a
merge updates three leaves. The trees of many different pieces are worked
side by side as rows of one array, and pieces already seen are looked up.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

# Splits a text into pieces: contractions, then words, numbers and signs with
# the space before them, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same split for texts of Latin letters and signs, several times as fast.
# Other texts go by the pattern above: they may hold numerals and white space
# that the two engines class differently.
_LATIN = "a-zA-Z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u01ba"
_LATIN_SPLIT = re.compile(rf""" ?[{_LATIN}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^\s0-9{_LATIN}]+|\s+(?!\S)|\s+""")
_BEYOND_LATIN = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-\u01ba]")

_CHARS = 1 << 19  # characters split at once
_TREE_CELLS = 1 << 19  # leaves of the trees worked side by side
_KNOWN_PIECES = 300_000  # pieces remembered by each worker, and their characters
_KNOWN_CHARS = 1 << 24
_ROWS = 1000
_LONG_PIECE = 1 << 10  # bytes from which a piece gets a tree of its own
_NONE = np.int64(1 << 62)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: one token in base 64 and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairEncoder:
    """Encodes texts by the ranks of a vocabulary whose ids are the ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.pattern = regex.compile(pattern)
        self._latin = pattern == SPLIT_PATTERN
        self._edge = regex.compile(r"\S(?=\s)")
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self._pairs = np.array(sorted(pairs), dtype=np.int64)
        self._merged = np.array([pairs[p] for p in self._pairs.tolist()], dtype=np.int64)
        self._bytes = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        self._rank_of = None
        self._known: dict[str, bytes] = {}
        self._known_chars = 0

    def split(self, text: str, start: int = 0, end: int | None = None) -> list[str]:
        """The pieces of ``text`` between two places."""
        end = len(text) if end is None else end
        if self._latin and not _BEYOND_LATIN.search(text, start, end):
            return _LATIN_SPLIT.findall(text, start, end)
        return self.pattern.findall(text, start, end)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the token that each pair merges into."""
        if not len(self._pairs):
            return np.full(left.shape, _NONE)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, wanted), len(self._pairs) - 1)
        return np.where((self._pairs[at] == wanted) & (left >= 0) & (right >= 0), self._merged[at], _NONE)

    def _merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Token ids of pieces of at most ``width`` bytes, a power of two."""
        n, depth = len(pieces), width.bit_length() - 1
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=n)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), dtype=np.uint8).reshape(n, width)
        places = np.arange(width)
        # One cell more on the right and the left stands for the ends.
        tokens = np.full((n, width + 2), -1, dtype=np.int64)
        tokens[:, :width] = np.where(places < sizes[:, None], self._bytes[raw], -1)
        after = np.tile(np.arange(1, width + 3), (n, 1))
        before = np.tile(np.arange(-1, width + 1), (n, 1))

        # A node holds rank * width + place, so that ties go to the left.
        tree = np.full((n, 2 * width), _NONE)
        ranks = self._pair_ranks(tokens[:, :width], tokens[:, 1 : width + 1])
        tree[:, width:] = np.where(ranks < _NONE, ranks * width + places, _NONE)
        for level in range(depth - 1, -1, -1):
            size = 1 << level
            tree[:, size : 2 * size] = np.minimum(tree[:, 2 * size : 4 * size : 2], tree[:, 2 * size + 1 : 4 * size : 2])

        rows = np.arange(n)
        while True:
            least = tree[rows, 1]
            some = least < _NONE
            rows, least = rows[some], least[some]
            if not len(rows):
                break
            rank, left = least // width, least % width
            right = after[rows, left]
            beyond, prior = after[rows, right], before[rows, left]
            tokens[rows, left], tokens[rows, right] = rank, -1
            after[rows, left], before[rows, np.minimum(beyond, width + 1)] = beyond, left
            following = self._pair_ranks(rank, tokens[rows, np.minimum(beyond, width)])
            leading = self._pair_ranks(tokens[rows, prior], rank)
            first = np.maximum(prior, 0)
            tree[rows, width + right] = _NONE
            tree[rows, width + left] = np.where(following < _NONE, following * width + left, _NONE)
            some = prior >= 0
            tree[rows[some], width + first[some]] = np.where(leading < _NONE, leading * width + first, _NONE)[some]
            for place in (right, left, first):
                node = width + place
                for _ in range(depth):
                    node = node >> 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
        ids = tokens[:, :width]
        live = ids >= 0
        packed = ids[live].astype("<u4").tobytes()
        ends = np.cumsum(live.sum(axis=1)) * 4
        return [packed[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _merge_long(self, data: bytes) -> bytes:
        """Token ids of one long piece, by a tree of its own."""
        if self._rank_of is None:
            self._rank_of = dict(zip(self._pairs.tolist(), self._merged.tolist())).get
        rank_of, none = self._rank_of, int(_NONE)
        width = 1 << (len(data) - 1).bit_length()
        tokens = self._bytes[np.frombuffer(data, dtype=np.uint8)].tolist()
        after, before = list(range(1, len(data) + 1)), list(range(-1, len(data) - 1))
        tree = [none] * (2 * width)

        def leaf(left: int) -> int:
            right = after[left]
            rank = rank_of(tokens[left] << 32 | tokens[right]) if right < len(tokens) else None
            return none if rank is None else rank * width + left

        tree[width : width + len(data)] = map(leaf, range(len(data)))
        for node in range(width - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        while tree[1] < none:
            rank, left = divmod(tree[1], width)
            right = after[left]
            tokens[left], tokens[right], after[left] = rank, -1, after[right]
            if after[left] < len(tokens):
                before[after[left]] = left
            for place in (right, left, before[left]):
                if place < 0:
                    continue
                node = width + place
                tree[node] = leaf(place) if place != right else none
                while node > 1:
                    node >>= 1
                    tree[node] = min(tree[2 * node], tree[2 * node + 1])
        return np.array([t for t in tokens if t >= 0], dtype="<u4").tobytes()

    def _learn(self, pieces: Iterable[str]) -> None:
        """Encode pieces not seen before, those of like length together."""
        if len(self._known) > _KNOWN_PIECES or self._known_chars > _KNOWN_CHARS:
            self._known.clear()
            self._known_chars = 0
        by_width: dict[int, list[tuple[str, bytes]]] = {}
        for piece in pieces:
            if piece not in self._known:
                data = piece.encode("utf-8", "surrogatepass")
                self._known_chars += len(piece)
                if data in self.ranks:
                    self._known[piece] = self.ranks[data].to_bytes(4, "little")
                elif len(data) > _LONG_PIECE:
                    self._known[piece] = self._merge_long(data)
                else:
                    by_width.setdefault(1 << max(len(data) - 1, 1).bit_length(), []).append((piece, data))
        for width, group in by_width.items():
            some = max(_TREE_CELLS // width, 1)
            for start in range(0, len(group), some):
                part = group[start : start + some]
                self._known.update(zip((p for p, _ in part), self._merge([d for _, d in part], width)))

    def _parts(self, text: str) -> Iterator[list[str]]:
        """The pieces of a text, a bounded stretch at a time. Stretches end
        before white space that follows something else, where pieces end too."""
        start = 0
        while start < len(text):
            edge = self._edge.search(text, start + _CHARS) if len(text) - start > _CHARS else None
            end = edge.end() if edge else len(text)
            yield self.split(text, start, end)
            start = end

    def encode_batch(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        waiting: list[list[str]] = []
        size = 0

        def ready() -> Iterator[bytes]:
            self._learn({p for pieces in waiting for p in pieces})
            for pieces in waiting:
                yield b"".join(map(self._known.__getitem__, pieces))
            waiting.clear()

        for text in texts:
            if len(text) > _CHARS:
                yield from ready()
                ids = []
                for pieces in self._parts(text):
                    self._learn(set(pieces))
                    ids.append(b"".join(map(self._known.__getitem__, pieces)))
                yield b"".join(ids)
                size = 0
                continue
            waiting.append(self.split(text))
            size += len(text)
            if size >= _CHARS:
                yield from ready()
                size = 0
        yield from ready()


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of at most ``_ROWS`` rows, to hold few results at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            yield batch.slice(start, _ROWS)


def _texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids``: the tokens of each whole text as packed
    little-endian unsigned 32-bit integers.

    Special tokens are ordinary text. A null text counts as empty and has no
    tokens. Repeated rows are each listed; other columns are not read; an
    empty table gives an empty result.
    """
    source = _texts(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BytePairEncoder(shared.value, pattern)
        for batch in _slices(batches):
            ids = list(encoder.encode_batch(x.as_py() for x in batch.column(1)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return source.mapInArrow(compute, f"doc_id {source.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that the packed ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: data for data, rank in shared.value.items()}.__getitem__
        for batch in _slices(batches):
            ids = batch.column(batch.schema.get_field_index("ids"))
            texts = [b"".join(map(token, np.frombuffer(x.as_py() or b"", dtype="<u4").tolist())) for x in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])
    return encoded.mapInArrow(compute, schema)
