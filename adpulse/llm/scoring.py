"""Scoring documents by cross-entropy difference.

Two language models of one kind and vocabulary, one of a target set and one
of all documents, give each word of a document a loss. Texts like the target
lose less under its model than under the background's.

Every word and every pair of neighbours is counted on its own, under a hash of
64 bits, so the tables of counts grow with the corpus. Documents are packed in
chunks, each of which asks once for the counts of the words and pairs in it.
The questions are dealt by hash, added up, and answered chunk by chunk.

Texts stay where they are read. A bitmap of fixed size tells which documents
may belong to the target set. Comparing ids alone finds the few that it takes
in wrongly, and their words are subtracted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import maybe_in, stored
from adpulse.llm.rolling import PrefixHashes, mixed

PAIR_WEIGHT = 0.6
SMOOTHING = 0.1

CHUNK_WORDS = 1 << 19  # words packed together
PART_KEYS = 1 << 20  # questions that are added up together

_STRETCH = 1 << 20  # bytes hashed at once

# Words consist of digits, letters and characters beyond ASCII.
_IS_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), dtype=np.uint8)

_CODEC = "zstd"


def word_hashes(text: bytes) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """Hashes of the words of a text, and of the word before them.

    A long text comes in stretches that end between words, any text in one at
    least. What comes before the first word, the start of the text, is 0.
    """
    before, start = np.uint64(0), 0
    while start < len(text) or not start:
        end = start + _STRETCH
        while end < len(text) and _IS_WORD[text[end]]:
            end += 1
        data = _LOWER[np.frombuffer(text[start:end], dtype=np.uint8)]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], _IS_WORD[data], [False]]).astype(np.int8)))
        words = mixed(PrefixHashes(data).between(edges[::2], edges[1::2])) if len(edges) else np.zeros(0, dtype=np.uint64)
        yield before, words
        before, start = words[-1] if len(words) else before, end


def _packed(values: np.ndarray) -> bytes:
    """Whole numbers, byte by byte of equal weight, compressed."""
    data = np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec=_CODEC, asbytes=True)


def _unpacked(data: bytes) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec=_CODEC, asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, dtype=np.uint8).reshape(8, -1).T).view(np.int64).reshape(-1)


def _packed_steps(ascending: np.ndarray) -> bytes:
    """Numbers in ascending order, by the steps between them."""
    return _packed(np.diff(ascending.view(np.uint64), prepend=np.uint64(0)))


def _unpacked_steps(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data).view(np.uint64), dtype=np.uint64)


class Chunk:
    """The words of some pieces of text: the vocabulary, the different pairs
    of neighbours in it, and the pairs that each piece holds."""

    def __init__(self, vocabulary: bytes, pairs: bytes, tokens: bytes):
        self.vocabulary = _unpacked_steps(vocabulary)
        self.before, self.word = np.divmod(_unpacked_steps(pairs).astype(np.int64), max(len(self.vocabulary), 1))
        self.piece, self.pair = np.divmod(_unpacked_steps(tokens).astype(np.int64), max(len(self.word), 1))
        # Even keys are words, odd ones are pairs.
        together = mixed(self.vocabulary[self.before] * np.uint64(3) + self.vocabulary[self.word])
        keys = np.concatenate([self.vocabulary & ~np.uint64(1), together | np.uint64(1)])
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    @staticmethod
    def pack(befores: list[np.uint64], words: list[np.ndarray]) -> dict[str, object]:
        """The columns of a chunk, from the words of its pieces."""
        sizes = np.array([len(w) for w in words])
        starts, some = np.cumsum(sizes) - sizes, sizes > 0
        vocabulary, at = np.unique(np.concatenate([*words, np.array(befores, dtype=np.uint64)]), return_inverse=True)
        word, first = np.split(at, [sizes.sum()])
        before = np.roll(word, 1)
        before[starts[some]] = first[some]
        pairs, pair = np.unique(before * len(vocabulary) + word, return_inverse=True)
        tokens = np.sort(np.repeat(np.arange(len(sizes)), sizes) * len(pairs) + pair)
        return {
            "n_keys": len(vocabulary) + len(pairs),
            "vocabulary": _packed_steps(vocabulary),
            "pairs": _packed_steps(pairs),
            "tokens": _packed_steps(tokens),
        }

    def counts(self, wanted: np.ndarray) -> np.ndarray:
        """How often each key occurs in the pieces in ``wanted``, and in all."""
        found = []
        for pair in (self.pair[wanted[self.piece]], self.pair):
            pairs = np.bincount(pair, minlength=len(self.word))
            words = np.bincount(self.word, pairs, len(self.vocabulary)).astype(np.int64)
            found.append(np.concatenate([words, pairs])[self.order])
        return np.array(found)

    def losses(self, counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """The summed negative log-probability of each piece's words.

        ``counts`` are those of the keys in the target set and in all
        documents; ``sums`` holds, for both, all words and those known, and
        the number of known words. Words that the target documents hold at
        least twice are known. All others together are one word.
        """
        own = np.empty_like(counts)
        own[:, self.order] = counts
        words, pairs = np.split(own, [len(self.vocabulary)], axis=1)
        known, found = words[0] > 1, []
        for word, pair, (total, total_known, n_known) in zip(words, pairs, sums):
            share = (np.where(known, word, total - total_known) + SMOOTHING) / (total + SMOOTHING * (n_known + 1))
            context = word[self.before]
            weight = np.where(context > 0, PAIR_WEIGHT, 0)
            loss = -np.log(weight * pair / np.maximum(context, 1) + (1 - weight) * share[self.word])
            found.append(np.bincount(self.piece, loss[self.pair]))
        return np.array(found)


def chunks(docs: DataFrame) -> DataFrame:
    """The documents of each ``fold``, packed: their ids, ``rows`` (a number
    for each, as long texts come in several pieces), whether they were
    ``found``, and the columns of ``Chunk``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        rows, numbers = count(first), count(first)
        waiting: dict[int, list[tuple]] = {0: [], 1: []}
        sizes = [0, 0]

        def ready(fold: int) -> pa.RecordBatch:
            ids, own, found, befores, words = zip(*waiting[fold])
            waiting[fold], sizes[fold] = [], 0
            columns = {"chunk": next(numbers), "fold": fold, "ids": ids, "rows": own, "found": found} | Chunk.pack(befores, words)
            return pa.RecordBatch.from_pylist([columns], schema=arrow)

        for batch in batches:
            arrow = pa.schema(
                [("chunk", pa.int64()), ("fold", pa.int32()), ("ids", pa.list_(batch.schema.field(0).type)), ("rows", pa.list_(pa.int64())), ("found", pa.list_(pa.bool_()))]
                + [("n_keys", pa.int64()), ("vocabulary", pa.binary()), ("pairs", pa.binary()), ("tokens", pa.binary())]
            )
            for doc_id, text, found, fold in zip(*batch.columns):
                row, fold = next(rows), fold.as_py()
                for before, words in word_hashes(text.as_py()):
                    waiting[fold].append((doc_id.as_py(), row, found.as_py(), before, words))
                    sizes[fold] += len(words) + 1
                    if sizes[fold] >= CHUNK_WORDS:
                        yield ready(fold)
        for fold in (0, 1):
            if waiting[fold]:
                yield ready(fold)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"chunk long, fold int, ids array<{id_type}>, rows array<long>, found array<boolean>, n_keys long, vocabulary binary, pairs binary, tokens binary"
    return docs.select("doc_id", "text", "found", "fold").mapInArrow(pack, schema)


def questions(packed: DataFrame, parts: int, correction: bool = False) -> DataFrame:
    """The keys of each chunk with their counts, in ``parts`` ranges of keys.

    A correction takes its documents out of the target set and has no chunk
    to answer.
    """

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, fold, found, *columns in zip(*batch.columns):
                chunk = Chunk(*(c.as_py() for c in columns))
                counts = chunk.counts(np.array(found.as_py(), dtype=bool))
                if correction:
                    counts = np.array([-counts[1], np.zeros_like(counts[1])])
                part = ((chunk.keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
                ranges = [slice(*x) for x in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array(part[cuts[:-1]], pa.int64()),
                    "chunk": pa.array([None if correction else number.as_py()] * len(ranges), pa.int64()),
                    "fold": pa.array([fold.as_py()] * len(ranges), pa.int32()),
                    "keys": pa.array([_packed_steps(chunk.keys[r]) for r in ranges], pa.binary()),
                    "counts": pa.array([_packed(counts[:, r].reshape(-1)) for r in ranges], pa.binary()),
                })

    columns = packed.select("chunk", "fold", "found", "vocabulary", "pairs", "tokens")
    return columns.mapInArrow(ask, "part long, chunk long, fold int, keys binary, counts binary")


def answers(asked: DataFrame) -> DataFrame:
    """For each part of a chunk, the counts of its keys in the other fold.

    A row without a chunk holds the part's ``sums`` by fold and set: all words,
    known ones, and the number of known words.
    """

    def add(rows: pa.Table) -> pa.Table:
        part, numbers, folds = (rows.column(i).to_pylist() for i in range(3))
        keys = [_unpacked_steps(k.as_py()) for k in rows.column(3)]
        different, at = np.unique(np.concatenate(keys), return_inverse=True)
        at = np.split(at, np.cumsum([len(k) for k in keys])[:-1])
        totals = np.zeros((2, 2, len(different)), dtype=np.int64)
        for fold, own, counts in zip(folds, at, rows.column(4)):
            for total, more in zip(totals[fold], _unpacked(counts.as_py()).reshape(2, -1)):
                np.add.at(total, own, more)
        words = totals[:, :, different & np.uint64(1) == 0]
        sums = [x for fold in words for total in fold for x in (total.sum(), total[fold[0] > 1].sum(), (fold[0] > 1).sum())]
        found = [(n, _packed(totals[1 - fold][:, own].reshape(-1))) for n, fold, own in zip(numbers, folds, at) if n is not None]
        return pa.table({
            "part": pa.array([part[0]] * (len(found) + 1), pa.int64()),
            "chunk": pa.array([None, *(n for n, _ in found)], pa.int64()),
            "counts": pa.array([None, *(c for _, c in found)], pa.binary()),
            "sums": pa.array([sums, *[None] * len(found)], pa.list_(pa.int64())),
        })

    return asked.groupBy("part").applyInArrow(add, "part long, chunk long, counts binary, sums array<long>")


def score_documents(docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much each document resembles the target documents.

    Documents fall in two halves by their ids; each is scored by the models
    of the other half, which have not seen it. A model gives a word the share
    that its pair has of the word before, interpolated with its own share.

    ``target_ids`` lists the ids of the target set in its first column.
    Returns ``doc_id``, ``n_tokens``, ``target_loss`` and ``background_loss``
    (for each word, in nats) and ``score``, the target's loss less the
    background's: the lower, the closer to the target. A text without words,
    null included, has no losses and no score. Repeated rows are each counted
    and listed; repeated or unknown target ids change nothing; other columns
    are not read; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    source = source.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int"))
    wanted = target_ids.select(F.col(target_ids.columns[0]).cast(source.schema["doc_id"].dataType).alias("doc_id")).distinct()

    packed = stored(chunks(maybe_in(source, wanted, seed=0)), "packed-words")
    suspects = maybe_in(source.select("doc_id"), wanted, seed=0).filter("found").select("doc_id").distinct()
    wrong = stored(suspects.join(wanted, "doc_id", "left_anti"), "not-targets")
    taken_in = maybe_in(source, wrong, seed=1).filter("found").join(wrong, "doc_id", "left_semi")
    # Packed in a job of its own, so that no task needs two Python workers.
    packed_wrong = stored(chunks(taken_in), "packed-words")

    parts = (packed.agg(F.sum("n_keys")).first()[0] or 0) // PART_KEYS + 1
    asked = questions(packed, parts).union(questions(packed_wrong, parts, correction=True))
    answered = stored(answers(asked), "word-counts")
    sums = np.zeros(12)
    for place, total in answered.filter("chunk IS NULL").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect():
        sums[place] = total
    sums = sums.reshape(2, 2, 3)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        own = left.to_pylist()[0]
        chunk = Chunk(own["vocabulary"], own["pairs"], own["tokens"])
        parts = sorted(zip(right.column("part").to_pylist(), right.column("counts").to_pylist()))
        counts = np.concatenate([np.zeros((2, 0), np.int64), *(_unpacked(c).reshape(2, -1) for _, c in parts)], axis=1)
        losses = np.zeros((2, len(own["rows"])))
        found = chunk.losses(counts, sums[1 - own["fold"]])
        losses[:, : found.shape[1]] = found
        sizes = np.bincount(chunk.piece, minlength=len(own["rows"]))
        ids = left.column("ids").combine_chunks().flatten()
        return pa.table({"row": pa.array(own["rows"], pa.int64()), "doc_id": ids, "n": pa.array(sizes, pa.int64()), "target": losses[0], "background": losses[1]})

    id_type = source.schema["doc_id"].dataType.simpleString()
    pieces = (
        packed.select("chunk", "fold", "ids", "rows", "vocabulary", "pairs", "tokens")
        .groupBy("chunk")
        .cogroup(answered.filter("chunk IS NOT NULL").select("chunk", "part", "counts").groupBy("chunk"))
        .applyInArrow(score, f"row long, doc_id {id_type}, n long, target double, background double")
    )
    whole = pieces.groupBy("row").agg(F.any_value("doc_id").alias("doc_id"), *(F.sum(c).alias(c) for c in ("n", "target", "background")))
    loss = lambda column: F.when(F.col("n") > 0, F.col(column) / F.col("n"))
    return whole.select(
        "doc_id",
        F.col("n").alias("n_tokens"),
        loss("target").alias("target_loss"),
        loss("background").alias("background_loss"),
        (loss("target") - loss("background")).alias("score"),
    )
