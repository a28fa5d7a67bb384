"""Files of token ids: round trips, and ids as the tokenizer gives them."""

from __future__ import annotations

import io
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from adpulse.llm import token_files


@pytest.fixture(scope="module")
def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def tokenizer(definition) -> Tokenizer:
    found = Tokenizer.from_str(definition)
    found.encode_special_tokens = True
    return found


class _Kept(io.BytesIO):
    def close(self) -> None:
        pass


@pytest.mark.parametrize("bits", [1, 8])
@given(st.lists(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=40), max_size=12))
@settings(max_examples=60, deadline=None)
def test_files_return_what_was_written(bits, docs):
    out = _Kept()
    writer = token_files.IdFileWriter(out, bits, block_ids=16)
    for i, ids in enumerate(docs):
        writer.add(i, np.array(ids, dtype="<u4"))
    writer.close()
    file = token_files.IdFile(out, len(out.getvalue()))
    assert [(i, ids.tolist()) for i, _, ids in file.documents()] == list(enumerate(docs))
    whole = [x for ids in docs for x in ids]
    for start, end in ((0, len(whole)), (len(whole) // 3, len(whole) // 2), (len(whole), len(whole))):
        assert file.ids(start, end).tolist() == whole[start:end]


def test_damaged_file_is_refused():
    out = _Kept()
    token_files.IdFileWriter(out).close()
    cut = out.getvalue()[:-3]
    with pytest.raises(ValueError):
        token_files.IdFile(io.BytesIO(cut), len(cut))


# Letters, marks, white space of several kinds, and characters that change
# when they are lower-cased or composed.
ODD = st.text(st.sampled_from("aAbZ09 .,'\"!?s\n\t\r\x0b\x1c\x1f\x85\xa0 　éÉßİΣσǅ́̇한語😀|<>-_"), max_size=40)


@pytest.fixture(scope="module")
def encoder(definition):
    return token_files.TextEncoder(definition)


@given(ODD | st.text(max_size=30))
@settings(max_examples=1500, deadline=None)
def test_ids_are_the_tokenizers_own(encoder, tokenizer, text):
    assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_long_texts_and_little_memory(definition, tokenizer, monkeypatch):
    monkeypatch.setattr(token_files, "_CHARS", 1000)
    monkeypatch.setattr(token_files, "_KNOWN_BYTES", 20_000)
    text = " ".join(f"Word{i % 700}, it's {'x' * (i % 90)}" for i in range(5000))
    assert token_files.TextEncoder(definition).encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_corpus_round_trip(spark, scratch, definition, tokenizer):
    """Repeated and missing ids, empty texts and clashing column names."""
    texts = [(5, "Some words"), (3, ""), (9, None), (3, "again <|endoftext|>"), (None, "no id"), (1, "long " * 250_000)]
    docs = spark.createDataFrame([(*t, 1, "f") for t in texts], "doc_id long, text string, start long, file string")
    token_files.write_token_files(docs, f"file://{scratch}/ids", definition, end_id=2)
    rows = sorted(token_files.read_token_files(spark, f"file://{scratch}/ids").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == [None, 1, 3, 3, 5, 9]
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:i]) for i in range(len(rows))]
    found = sorted((str(r["doc_id"]), np.frombuffer(r["ids"], "<u4").tolist()) for r in rows)
    assert found == sorted((str(i), tokenizer.encode(t or "", add_special_tokens=False).ids + [2]) for i, t in texts)
    with pytest.raises(AnalysisException):
        token_files.write_token_files(docs, f"file://{scratch}/ids", definition)


def test_no_documents(spark, scratch, definition):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, f"file://{scratch}/none", definition)
    assert not token_files.read_token_files(spark, f"file://{scratch}/none").collect()
