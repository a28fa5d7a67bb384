"""Language identification by character n-gram models.

Each language has an interpolated Kneser-Ney model over letters and word
ends. All models share sorted arrays of n-grams, so one search finds the
probabilities in every language. The language with the lowest cross-entropy
for each character wins, unless the text is less likely than texts of that
language ever are.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import keyed_rows, without

ORDER = 4
DISCOUNT = 0.75
UNKNOWN = "und"

# The models are fitted on about this many texts, dealt evenly over the
# languages, each of at most so many bytes. Languages that only have longer
# texts are learned from this many characters of each.
SAMPLE_TEXTS = 4000
SAMPLE_TEXT_BYTES = 20_000

# Added to the highest cross-entropy seen in calibration, and the allowance
# for short texts, in nats for each character.
REJECT_MARGIN = 0.5
SHORT_TEXT_ALLOWANCE = 6.0

# Languages with fewer texts than this are learned from all of them.
LEAST_CALIBRATED = 5

_PIECE = 1 << 18  # characters worked on at once
_CODE_BITS = 16


@cache
def _letters() -> np.ndarray:
    """Symbol of each code point: letters as they are, all else 0."""
    points = np.arange(0x110000, dtype=np.uint32)
    is_letter = np.fromiter((unicodedata.category(chr(x))[0] == "L" for x in range(0x110000)), dtype=bool, count=0x110000)
    return np.where(is_letter, np.maximum(points & 0xFFFF, 1), 0).astype(np.uint64)


def symbols(text: str) -> np.ndarray:
    """Lower-case letters of ``text``; whatever lies between them is one 0."""
    codes = _letters()[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    keep = codes != 0
    keep[1:] |= codes[:-1] != 0
    return codes[keep]


def _grams(codes: np.ndarray, order: int) -> np.ndarray:
    """The n-gram ending at each symbol from the ``ORDER``-th on."""
    packed = np.zeros(len(codes) - ORDER + 1, dtype=np.uint64)
    for i in range(ORDER - order, ORDER):
        packed = (packed << np.uint64(_CODE_BITS)) | codes[i : i + len(packed)]
    return packed


@dataclass
class _Level:
    """One order of all models: n-grams with the log-probability of their last
    symbol, and contexts with the log-weight left to the next lower order."""

    grams: np.ndarray
    log_p: np.ndarray
    contexts: np.ndarray
    log_rest: np.ndarray


class LanguageModels:
    """Character models of several languages over shared n-gram arrays."""

    def __init__(self, samples: dict[str, list[str]]):
        """Fit on the texts of each language. Each fifth text is kept out of
        the counts and sets how unlikely a text of the language may be. A
        language of fewer than ``LEAST_CALIBRATED`` texts rejects none."""
        self.languages = sorted(samples)
        if not samples:
            return
        counted = [self._counts([t for i, t in enumerate(samples[x]) if i % 5 or len(samples[x]) < LEAST_CALIBRATED]) for x in self.languages]
        self.levels: list[_Level] = []
        self._fit(counted)
        self.limits = np.full(len(self.languages), np.inf)
        for k, language in enumerate(self.languages):
            if len(samples[language]) < LEAST_CALIBRATED:
                continue
            held = samples[language][::5]
            sums, sizes = self.log_likelihoods(held)
            used = sizes > 0
            if used.any():
                entropy = -sums[used, k] / sizes[used]
                self.limits[k] = (entropy - SHORT_TEXT_ALLOWANCE / np.sqrt(sizes[used])).max() + REJECT_MARGIN

    @staticmethod
    def _counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        lead = np.zeros(ORDER - 1, dtype=np.uint64)
        parts = [_grams(np.concatenate([lead, s]), ORDER) for t in texts if len(s := symbols(t))]
        return np.unique(np.concatenate(parts), return_counts=True) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def _fit(self, counted: list[tuple[np.ndarray, np.ndarray]]) -> None:
        """Kneser-Ney from the lowest order up: the highest order uses counts,
        each lower one the number of different symbols seen before."""
        by_order = {ORDER: counted}
        for order in range(ORDER - 1, 0, -1):
            mask = np.uint64((1 << (_CODE_BITS * order)) - 1)
            by_order[order] = [np.unique(grams & mask, return_counts=True) for grams, _ in by_order[order + 1]]
        symbols_known = max(len(np.unique(np.concatenate([g for g, _ in by_order[1]]))), 1)
        self.floor = -np.log(symbols_known + 1.0)
        for order in range(1, ORDER + 1):
            grams = np.unique(np.concatenate([g for g, _ in by_order[order]]))
            contexts = np.unique(grams >> np.uint64(_CODE_BITS))
            level = _Level(grams, np.zeros((len(grams), len(counted))), contexts, np.zeros((len(contexts), len(counted))))
            lower = np.full((len(grams), len(counted)), self.floor)
            if order > 1:
                lower = self._log_p(grams & np.uint64((1 << (_CODE_BITS * (order - 1))) - 1), order - 1)
            place = np.searchsorted(contexts, grams >> np.uint64(_CODE_BITS))
            for k, (seen, counts) in enumerate(by_order[order]):
                full = np.zeros(len(grams))
                full[np.searchsorted(grams, seen)] = counts
                total = np.bincount(place, full, len(contexts))
                kinds = np.bincount(place, full > 0, len(contexts))
                rest = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
                own = np.maximum(full - DISCOUNT, 0) / np.maximum(total, 1)[place]
                level.log_rest[:, k] = np.log(rest)
                level.log_p[:, k] = np.log(own + rest[place] * np.exp(lower[:, k]))
            level.log_p, level.log_rest = level.log_p.astype(np.float32), level.log_rest.astype(np.float32)
            self.levels.append(level)

    def _log_p(self, grams: np.ndarray, order: int) -> np.ndarray:
        """Log-probability of the last symbol of each n-gram, in each language."""
        if order == 0:
            return np.full((len(grams), len(self.languages)), self.floor, dtype=np.float32)
        level = self.levels[order - 1]
        if not len(level.grams):
            return np.full((len(grams), len(self.languages)), self.floor, dtype=np.float32)
        at = np.minimum(np.searchsorted(level.grams, grams), len(level.grams) - 1)
        result = level.log_p[at]
        missing = np.flatnonzero(level.grams[at] != grams)
        if len(missing):
            unseen = grams[missing]
            lower = self._log_p(unseen & np.uint64((1 << (_CODE_BITS * (order - 1))) - 1), order - 1)
            context = unseen >> np.uint64(_CODE_BITS)
            at = np.minimum(np.searchsorted(level.contexts, context), len(level.contexts) - 1)
            result[missing] = lower + np.where((level.contexts[at] == context)[:, None], level.log_rest[at], 0)
        return result

    def log_likelihoods(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihood of each text in each language, and its symbols.

        A long text is worked through in pieces, short ones together.
        """
        texts = list(texts)
        sums, sizes = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts), dtype=np.int64)
        waiting: list[tuple[int, np.ndarray]] = []
        size = 0

        def work() -> None:
            codes = np.concatenate([c for _, c in waiting])
            ends = np.cumsum([len(c) for _, c in waiting])
            starts = np.concatenate([[0], ends[:-1]])
            own = np.ones(len(codes) - ORDER + 1, dtype=bool)
            for back in range(1, ORDER):  # n-grams that reach into the next text
                own[(ends[:-1] - back)[ends[:-1] - back < len(own)]] = False
            log_p = self._log_p(_grams(codes, ORDER)[own], ORDER)
            lengths = ends - starts - ORDER + 1
            offsets = np.concatenate([[0], np.cumsum(lengths)[:-1]])
            rows = np.array([i for i, _ in waiting])
            np.add.at(sums, rows, np.add.reduceat(log_p, offsets, axis=0, dtype=np.float64))
            np.add.at(sizes, rows, lengths)

        for i, text in enumerate(texts):
            lead = np.zeros(ORDER - 1, dtype=np.uint64)
            for start in range(0, len(text or ""), _PIECE):
                found = symbols(text[start : start + _PIECE])
                if not found.any():
                    continue
                codes = np.concatenate([lead, found])
                lead = codes[1 - ORDER :]
                waiting.append((i, codes))
                size += len(codes)
                if size >= _PIECE:
                    work()
                    waiting, size = [], 0
        if waiting:
            work()
        return sums, sizes

    def identify(self, texts: Iterable[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, confidence and acceptance of each text."""
        if not self.languages:
            n = len(list(texts))
            return [UNKNOWN] * n, np.zeros(n), np.zeros(n, dtype=bool)
        sums, sizes = self.log_likelihoods(texts)
        some = np.maximum(sizes, 1)
        entropy = -sums / some[:, None]
        best = entropy.argmin(axis=1)
        # The posterior after at most 20 characters of average likelihood.
        shown = np.exp((entropy.min(axis=1, keepdims=True) - entropy) * np.minimum(sizes, 20)[:, None])
        score = np.where(sizes > 0, 1 / shown.sum(axis=1), 0.0)
        accepted = (sizes > 0) & (entropy.min(axis=1) <= self.limits[best] + SHORT_TEXT_ALLOWANCE / np.sqrt(some))
        return [self.languages[k] if n else UNKNOWN for k, n in zip(best, sizes)], score, accepted


def fit(docs: DataFrame, text_col: str = "text", language_col: str = "lang", id_col: str = "doc_id", texts: int = SAMPLE_TEXTS) -> LanguageModels:
    """Fit the models on a bounded sample of the labelled rows.

    Rows without a language or text are left out, as are texts over
    ``SAMPLE_TEXT_BYTES`` where the language has shorter ones. The ids' hashes
    choose the sample, so that it is the same however the rows are partitioned.
    """
    size = F.octet_length(text_col)
    # A whole number below a million, and a fraction for languages of more texts.
    draw = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) + F.pmod(F.xxhash64(F.lit(1), id_col), F.lit(1_000_000)) / 1_000_000
    labelled = docs.filter(F.col(language_col).isNotNull() & (size > 0)).select(
        F.col(language_col).alias("language"),
        F.substring(text_col, 1, SAMPLE_TEXT_BYTES).alias("text"),
        (size > SAMPLE_TEXT_BYTES).alias("long"),
        draw.alias("draw"),
    )
    counts = {(r["language"], r["long"]): r["count"] for r in labelled.groupBy("language", "long").count().collect()}
    used = {(language, long): n for (language, long), n in counts.items() if not long or (language, False) not in counts}
    if not used:
        return LanguageModels({})
    drawn = F.lit(False)
    for (language, long), n in used.items():
        drawn |= (F.col("language") == language) & (F.col("long") == long) & (F.col("draw") < 1_000_000 * min(1.0, texts / len(used) / n))
    samples: dict[str, list[str]] = {}
    for language, text in sorted(labelled.filter(drawn).select("language", "text").collect()):
        samples.setdefault(language, []).append(text)
    return LanguageModels(samples)


def identify(docs: DataFrame, models: LanguageModels, id_col: str = "doc_id", text_col: str = "text", keep: Column | None = None) -> DataFrame:
    """The language of each whole text.

    Returns ``doc_id``, ``keep`` under its own name if given, ``lang_pred``,
    ``score`` (0 to 1) and ``accepted``, false for texts unlike any text of
    the language. A null text or one without letters is ``und`` with score 0
    and not accepted, as is any text if no language was learned. Repeated rows are each listed; other columns are not
    read; an empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *([] if keep is None else [keep]))
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages, score, accepted = shared.value.identify(batch.column(1).to_pylist())
            kept = [c for i, c in enumerate(batch.columns) if i != 1]
            names = [n for i, n in enumerate(batch.schema.names) if i != 1]
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.array(languages, pa.string()), pa.array(score), pa.array(accepted)], names=[*names, "lang_pred", "score", "accepted"]
            )

    schema = source.drop("text").schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    return source.mapInArrow(compute, schema)


def drop_rejected(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """``docs`` without those that no language accepts, all columns unchanged.

    Null texts and those without letters go. Where no language was learned,
    for lack of labels, all documents stay. Repeated rows stay or go together.
    """
    if not models.languages:
        return docs
    return without(docs, identify(keyed_rows(docs), models).filter("not accepted"))
