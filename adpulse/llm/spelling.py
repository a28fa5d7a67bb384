"""Grouping words with their spelling variants.

Two words are near if one code point inserted, deleted or replaced turns one
into the other. Then their common prefix and their common suffix together
reach the longer word's length less one, so one of the two covers half of it.
Words that share such a half meet in tiles: the code points of a tile's words
form padded matrices, and all their common prefixes and suffixes are measured
at once, column by column.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import stored

# Runs of basic Latin letters and of the letters from À to ÿ.
WORD = r"[A-Za-zÀ-ÿ]+"

# Words that share a half are compared in blocks of about this many.
BLOCK_WORDS = 2048

# Small groups are compared together until they hold this many words.
_BUNDLE_WORDS = 192

_TILE = ["longer", "side", "half", "first", "second"]


def word_counts(docs: DataFrame, text_col: str = "text", least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``: the words of all texts with A to Z in lower case,
    of at least ``least_length`` code points and ``least_count`` occurrences."""
    text = F.translate(F.col(text_col), string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).alias("word"))
    counts = words.filter(F.length("word") >= least_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.filter(F.col("n") >= least_count)


def tiles(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each word in every tile where it may meet a near word.

    A tile is for pairs whose longer word has ``longer`` code points and that
    share its first (``side`` 0) or last ``half``. Where more than
    ``block_words`` words share a half, they are dealt into blocks, and each
    two blocks have a tile of their own.
    """
    halves = words.select("word", "n", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longer")).selectExpr(
        "word",
        "n",
        "longer",
        "stack(2, 0, left(word, longer div 2), 1, right(word, longer div 2)) AS (side, half)",
    )
    key = ["longer", "side", "half"]
    crowded = halves.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / block_words).cast("int").alias("blocks")).filter("blocks > 1")
    placed = halves.join(crowded, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    return placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *key, F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"), "blocks", "block", "word", "n"
    )


def _codes(words: list[str], width: int) -> np.ndarray:
    """The code points of each word in a row, padded with zeros."""
    codes = np.array(words, dtype=f"U{width}").view(np.uint32).reshape(len(words), width)
    return codes.astype(np.uint8) if codes.max(initial=0) < 256 else codes


def _common(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many leading code points each of ``rows`` shares with each word."""
    same = np.ones((len(rows), len(codes)), dtype=bool)
    total = np.zeros(same.shape, dtype=np.uint8 if codes.shape[1] < 256 else np.uint32)
    for column in codes.T:
        same &= column[rows, None] == column
        if not same.any():
            break
        total += same
    return total


def near_in_tile(words: list[str], n: np.ndarray, block: np.ndarray, longer: int, side: int, across: bool) -> pa.RecordBatch:
    """For each word with near words in the tile: their number, and the one
    that occurs most (the least of those that tie).

    A pair that shares both halves is left to side 0. ``across`` compares
    words of different blocks only.
    """
    order = np.lexsort((np.array(words), -n))
    words, n, block = [words[i] for i in order], n[order], block[order]
    sizes = np.array([len(w) for w in words])
    rows = np.flatnonzero(sizes == longer)
    prefix = _common(_codes(words, longer), rows)
    suffix = _common(_codes([w[::-1] for w in words], longer), rows)
    half = longer // 2
    near = (prefix < longer) & (prefix.astype(np.int64) + suffix >= longer - 1)
    near &= prefix >= half if side == 0 else (suffix >= half) & (prefix < half)
    if across:
        near &= block[rows, None] != block
    # A longer word finds its near words along its row, a shorter one along its column.
    count, best = np.zeros(len(words), dtype=np.int64), np.zeros(len(words), dtype=np.int64)
    count[rows], best[rows] = near.sum(axis=1), near.argmax(axis=1)
    shorter = np.flatnonzero(sizes < longer)
    if len(rows) and len(shorter):
        count[shorter], best[shorter] = near[:, shorter].sum(axis=0), rows[near[:, shorter].argmax(axis=0)]
    found = np.flatnonzero(count)
    return pa.RecordBatch.from_pydict({
        "word": pa.array([words[i] for i in found], pa.string()),
        "n_near": pa.array(count[found], pa.int64()),
        "near_n": pa.array(n[best[found]], pa.int64()),
        "near": pa.array([words[i] for i in best[found]], pa.string()),
    })


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one tile, or of several small ones of the same kind."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held:
                last = held[-1]
                kind = row["longer"] == last["longer"] and row["side"] == last["side"] and row["blocks"] == last["blocks"] == 1
                if any(row[k] != last[k] for k in _TILE) and not (kind and len(held) < _BUNDLE_WORDS):
                    yield held
                    held = []
            held.append(row)
    if held:
        yield held


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, n_near, near_n, near`` for each word that has near words: how
    many they are, and the one of them that occurs most (of several, the
    least in code-point order) with its count."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _bundles(batches):
            if len(rows) > 1:
                column = lambda name: np.array([r[name] for r in rows])
                first = rows[0]
                yield near_in_tile(
                    [r["word"] for r in rows], column("n"), column("block"), first["longer"], first["side"], first["first"] != first["second"]
                )

    found = (
        tiles(words, block_words)
        .repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
        .mapInArrow(compare, "word string, n_near long, near_n long, near string")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.less")).alias("near_n"), F.col("best.near").alias("near")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each word's forms lead to, as ``word, root``.

    Each round doubles the steps taken, and a form occurs at least twice as
    often as its word, so few rounds are needed.
    """
    current, open_ends = stored(forms.select("word", F.col("form").alias("root")), "forms"), 1
    while open_ends:
        onward = current.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(current.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        current, open_ends = step.drop("moved"), step.filter("moved").count()
    return current


def group_variants(words: DataFrame, times: int = 2, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Give each word of ``words`` (``word, n``) the spelling it stems from.

    ``form`` is the near word that occurs most (of several, the least in
    code-point order), if it occurs at least ``times`` (2 or more) as often
    as the word, else null; ``root`` is the last word that forms lead to, the
    word itself if it has none. Returns ``word, form, root, n, n_near,
    form_n``, one row for each word. A repeated word counts once, with the
    sum of its counts; null and empty words are left out; other columns are
    not read; an empty table gives an empty result.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead in a circle")
    words = stored(words.filter("word != ''").groupBy("word").agg(F.sum("n").cast("long").alias("n")), "words")
    close = words.join(near_words(words, block_words), "word", "left")
    is_form = F.col("near_n") >= times * F.col("n")
    formed = stored(
        close.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("near")).alias("form"),
            F.when(is_form, F.col("near_n")).alias("form_n"),
        ),
        "near-words",
    )
    rooted = formed.join(_roots(formed.filter("form IS NOT NULL")), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
