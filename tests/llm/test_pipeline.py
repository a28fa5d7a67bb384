"""The corpus pipeline as a whole, over made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import time

import numpy as np
import tiktoken

import corpus_pipeline
from adpulse.llm import language, secrets, tokens
from adpulse.llm.jobs import RANK_FILE

SCHEMA = "doc_id long, text string, lang string, source string, `odd name` string, found boolean"
ENGLISH = "the of and to in is that it was for on are with as his they at be this from have".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split()


def prose(rng: random.Random, words: list[str], n: int = 80) -> str:
    return " ".join(rng.choice(words) + rng.choice(["", "", "er", "ing"] if words is ENGLISH else ["", "", "en", "ung"]) for _ in range(n))


def test_pipeline_keeps_one_of_each_clean_text(spark, scratch):
    rng = random.Random(2)
    texts = {i: (prose(rng, words), lang) for i, (words, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 40)}
    clean = set(texts)
    passage = prose(rng, ENGLISH, 40)
    texts |= {
        100: (texts[0][0].upper(), "en"),  # an equal text with a greater id, which stays
        101: (prose(rng, ENGLISH, 30) + " " + passage, "en"),
        102: (None, None),
        103: ("", "en"),
        104: ("0101 2929 --- 11", None),
    }
    rows = [(i, t, lang, "s", "x", None) for i, (t, lang) in texts.items()]
    spark.createDataFrame(rows + rows[5:6], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("q1", passage), ("q2", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(found) == clean - {0} | {100}
    encoding = tiktoken.Encoding("own", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)), special_tokens={})
    for i, row in found.items():
        assert np.frombuffer(row["ids"], "<u4").tolist() == encoding.encode_ordinary(texts[i][0])
        assert row["decoded_sha256"] == hashlib.sha256(texts[i][0].encode()).hexdigest()


def test_corpus_without_labels_or_with_few_keeps_its_documents(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, prose(rng, ENGLISH), None, "s", "x", None) for i in range(6)], SCHEMA)
    assert language.drop_rejected(docs, language.fit(docs)).count() == 6
    few = spark.createDataFrame([(i, prose(rng, GERMAN), "de" if i < 2 else None, "s", "x", None) for i in range(30)], SCHEMA)
    assert language.drop_rejected(few, language.fit(few)).count() == 30
    assert language.drop_rejected(few.limit(0), language.fit(few)).columns == few.columns


def test_many_secrets_in_one_text_take_linear_time(spark):
    """A made-up log with 100,000 keys."""
    text = "é ".join(f"token=a1b2c3d4{i:06d}" for i in range(100_000))
    docs = spark.createDataFrame([(1, text, None, "s", "x", None)], SCHEMA)
    began = time.monotonic()
    (row,) = secrets.scan_secrets(docs).collect()
    assert row["n_assign"] == row["n_live"] == 100_000
    assert row["spans"].startswith("assign:0:20,live:6:20,assign:22:42,")
    assert time.monotonic() - began < 60
