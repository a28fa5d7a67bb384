"""Removing passages of benchmark items, or the documents that hold them.

A generalised suffix automaton accepts every sequence of words that occurs
in an item. The words of each document stream through it; the length matched
at each word tells where passages of an item end.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import keyed_rows, stored, without

WINDOW = 13

# A document is contaminated if passages make up one word in this many.
COVERAGE = 20

# Passages of more words than this are cut from any document.
MOST_WORDS = 50

# Items are matched in blocks of about this many words, so that an automaton
# stays small whatever the number of items.
BLOCK_WORDS = 200_000

# Words consist of digits, letters a-z (upper case counts as lower) and all
# characters beyond ASCII; anything else is a gap.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class PassageAutomaton:
    """A suffix automaton over the words of many items.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one.
    """

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.moves: list[dict[bytes, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        items = [(item, words) for item, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        #: Items by the state and length of their windows.
        self.owners: dict[int, dict[int, set[str]]] = {}
        for item, words in items:
            size = min(window, len(words))
            for end, state, length in self._matches(words):
                if length >= size and end >= size:
                    state = self._ancestor(state, size)
                    self.owners.setdefault(state, {}).setdefault(size, set()).add(item)
        self.shortest = min((min(window, len(w)) for _, w in items), default=0)
        self._runs = re.compile(b"\x01{%d,}" % max(self.shortest, 1))

    def _extend(self, last: int, word: bytes) -> int:
        known = self.moves[last].get(word)
        if known is not None and self.lengths[known] == self.lengths[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._add({}, self.lengths[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.moves[at]:
            self.moves[at][word] = new
            at = self.links[at]
        if at >= 0:
            target = self.moves[at][word]
            self.links[new] = target if self.lengths[target] == self.lengths[at] + 1 else self._split(at, word, target)
        return new

    def _add(self, moves: dict[bytes, int], length: int, link: int) -> int:
        self.moves.append(moves)
        self.lengths.append(length)
        self.links.append(link)
        return len(self.moves) - 1

    def _split(self, at: int, word: bytes, target: int) -> int:
        """Give the shorter sequences of ``target`` a state of their own."""
        shorter = self._add(dict(self.moves[target]), self.lengths[at] + 1, self.links[target])
        self.links[target] = shorter
        while at >= 0 and self.moves[at].get(word) == target:
            self.moves[at][word] = shorter
            at = self.links[at]
        return shorter

    def _ancestor(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a match."""
        while self.lengths[self.links[state]] >= length:
            state = self.links[state]
        return state

    def _matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """After each word: its end, the state, and the words matched."""
        moves, links, lengths = self.moves, self.links, self.lengths
        state = length = 0
        for end, word in enumerate(words, 1):
            following = moves[state].get(word)
            while following is None and state:
                state = links[state]
                length = lengths[state]
                following = moves[state].get(word)
            if following is not None:
                state, length = following, length + 1
            yield end, state, length

    def passages(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Runs of words (first, end) inside windows, and the windows' items."""
        runs: list[tuple[int, int]] = []
        found: set[str] = set()
        if not self.shortest:
            return runs, found
        known = bytes(map(self.moves[0].__contains__, words))
        for run in self._runs.finditer(known):
            for end, state, length in self._matches(words[run.start() : run.end()]):
                if length < self.shortest:
                    continue
                reach = 0
                while state > 0:
                    for size, items in self.owners.get(state, {}).items():
                        if size <= length:
                            found |= items
                            reach = max(reach, size)
                    state = self.links[state]
                if reach:
                    end += run.start()
                    start = end - reach
                    while runs and runs[-1][1] >= start:
                        start = min(start, runs.pop()[0])
                    runs.append((start, end))
        return runs, found


def _blocks(benchmark: DataFrame, item_col: str, text_col: str, window: int, block_words: int) -> Iterator[PassageAutomaton]:
    """Automata over the items, a bounded number of words each.

    An item longer than a block is cut into pieces that overlap by a window
    less one word, which keeps all of its windows.
    """
    rows = benchmark.select(F.col(item_col).cast("string"), F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    waiting: list[tuple[str, list[bytes]]] = []
    size = 0
    for item, text in rows.toLocalIterator():
        words = words_of(bytes(text))
        for start in range(0, max(len(words) - window + 1, 1), block_words):
            piece = words[start : start + block_words + window - 1]
            waiting.append((item or "", piece))
            size += len(piece)
            if size >= block_words:
                yield PassageAutomaton(waiting, window)
                waiting, size = [], 0
    yield PassageAutomaton(waiting, window)


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    coverage: int = COVERAGE,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """How much of each document consists of passages from benchmark items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside passages),
    ``n_items``, ``items_sha256`` (of the sorted item ids, comma-joined),
    ``contaminated`` and ``passages`` (first and end word of each). Null texts
    and items have no words and match nothing; a null item id counts as
    empty. Repeated rows are each listed, repeated items count once; other
    columns are not read; an empty table of documents gives an empty result.
    """
    spark = docs.sparkSession
    passages = "array<struct<first: int, end: int>>"
    found = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"),
        F.lit(0).cast("long").alias("n_words"),
        F.expr(f"CAST(array() AS {passages})").alias("passages"),
        F.expr("CAST(array() AS array<string>)").alias("items"),
    )

    def matcher(shared, more: bool):
        def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = shared.value
            for batch in batches:
                sizes, runs, items = [], [], []
                for text, before, named in zip(batch.column(1), batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                    words = words_of(text.as_py())
                    new, owners = automaton.passages(words)
                    sizes.append(len(words))
                    runs.append([*before, *({"first": a, "end": b} for a, b in new)])
                    items.append([*named, *owners])
                texts = batch.column(1) if more else pa.array([b""] * len(sizes), batch.schema.field(1).type)
                columns = [pa.array(c, batch.schema.field(i).type) for i, c in enumerate((sizes, runs, items), 2)]
                yield pa.RecordBatch.from_arrays([batch.column(0), texts, *columns], names=batch.schema.names)

        return match

    blocks = _blocks(benchmark, item_col, item_text_col, window, block_words)
    block = next(blocks)
    while block:
        following = next(blocks, None)
        found = found.mapInArrow(matcher(spark.sparkContext.broadcast(block), following is not None), found.schema)
        block = following

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for n, runs, items in zip(*(c.to_pylist() for c in batch.columns[1:])):
                joined: list[dict] = []
                for run in sorted(runs, key=lambda r: r["first"]):
                    if joined and run["first"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], run["end"])
                    else:
                        joined.append(dict(run))
                hit, items = sum(r["end"] - r["first"] for r in joined), sorted(set(items))
                digest = hashlib.sha256(",".join(items).encode()).hexdigest()
                rows.append((n, hit, len(items), digest, hit > 0 and coverage * hit >= n, joined))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.bool_(), batch.schema.field(2).type]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                names=["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "passages"],
            )

    schema = found.select("doc_id").schema
    for name, kind in (("n_words", "long"), ("n_hit", "long"), ("n_items", "long"), ("items_sha256", "string"), ("contaminated", "boolean")):
        schema = schema.add(name, kind)
    return found.drop("text").mapInArrow(measure, schema.add(found.schema["passages"]))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: int = COVERAGE) -> DataFrame:
    """``docs`` without the contaminated ones, all columns unchanged. Texts
    without words, null ones included, stay; repeated rows stay or go
    together."""
    return without(docs, find_passages(keyed_rows(docs), benchmark, window, coverage).filter("contaminated"))


def without_runs(text: str, runs: Iterable[dict]) -> str:
    """``text`` less some runs of its words, each from ``first`` to before
    ``end``, and what lies between the words of a run."""
    data = text.encode("utf-8", "surrogatepass")
    places = [m.span() for m in re.finditer(b"[^ ]+", data.translate(_WORD_BYTES))]
    kept, start = [], 0
    for run in runs:
        kept.append(data[start : places[run["first"]][0]])
        start = places[run["end"] - 1][1]
    return b"".join([*kept, data[start:]]).decode("utf-8", "surrogatepass")


def cut_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, coverage: int = COVERAGE, most_words: int = MOST_WORDS
) -> DataFrame:
    """``docs`` with passages of benchmark items cut from their texts.

    Passages of more than ``most_words`` words go from any document; from one
    that is contaminated by ``coverage``, all go. All rows and other columns
    stay as they are, null and empty texts too. Repeated rows are cut alike.
    """
    found = find_passages(keyed_rows(docs), benchmark, window, coverage)
    runs = F.expr(f"filter(passages, p -> contaminated OR p.end - p.first > {int(most_words)})")
    cuts = stored(found.select("doc_id", runs.alias("runs")).filter("size(runs) > 0").dropDuplicates(["doc_id"]), "passages")

    @F.pandas_udf("string")
    def rest(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([t if r is None else without_runs(t, r) for t, r in zip(texts, runs)], dtype=object)

    rows = keyed_rows(docs).select("doc_id", "row").join(cuts, "doc_id", "left")
    return rows.select(F.col("row").withField("text", rest("row.text", "runs")).alias("row")).select("row.*")
