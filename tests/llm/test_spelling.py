"""Spelling variants against a brute-force version."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from adpulse.llm import spelling


def edits_apart(a: str, b: str) -> bool:
    """Whether one code point inserted, deleted or replaced turns a into b."""
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def brute_force(n: dict[str, int], times: int = 2) -> list[tuple]:
    near = {w: [v for v in n if edits_apart(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b is not None and n[b] >= times * n[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return w if form[w] is None else root(form[w])

    return sorted((w, form[w] or "", root(w), n[w], len(near[w]), n[form[w]] if form[w] else 0) for w in n)


def grouped(df) -> list[tuple]:
    return sorted((r["word"], r["form"] or "", r["root"], r["n"], r["n_near"], r["form_n"] or 0) for r in df.collect())


@pytest.mark.parametrize("block_words", [spelling.BLOCK_WORDS, 7])
def test_variants_match_brute_force(spark, block_words):
    """Few letters give many near words; small blocks cut crowded halves."""
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(400)}
    n = {w: rng.choice([1, 2, 4, 8, 16, 33]) for w in words} | {"語語語": 3, "語語": 9, "x" * 300: 1, "x" * 299: 2}
    table = spark.createDataFrame(list(n.items()), "word string, n long")
    assert grouped(spelling.group_variants(table, block_words=block_words)) == brute_force(n)


def test_words_of_odd_texts(spark):
    """Made-up texts with gaps, repeats, marks and clashing column names."""
    texts = ["Große große GROßE, Étage Étage Étage étage", None, "", "word word wor", "many1many many-many", "longer " * 50_000]
    docs = spark.createDataFrame([(i, t, 1, "w") for i, t in enumerate(texts)], "doc_id long, text string, n long, word string")
    found = dict(map(tuple, spelling.word_counts(docs, least_length=4, least_count=2).collect()))
    assert found == {"große": 3, "Étage": 3, "word": 2, "many": 4, "longer": 50_000}
    assert not spelling.word_counts(docs.limit(0)).collect()


def test_repeated_missing_and_no_words(spark):
    rows = [("apple", 1, "x"), ("apple", 2, "y"), ("apples", 6, "z"), (None, 9, "a"), ("", 9, "b")]
    table = spark.createDataFrame(rows, "word string, n long, form string")
    assert grouped(spelling.group_variants(table)) == [("apple", "apples", "apples", 3, 1, 6), ("apples", "", "apples", 6, 1, 0)]
    assert not spelling.group_variants(table.limit(0)).collect()
    with pytest.raises(ValueError):
        spelling.group_variants(table, times=1)
