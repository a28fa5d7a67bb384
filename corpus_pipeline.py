"""Preparing a corpus for training a language model, stage by stage.

Each stage takes the documents that the one before it kept. All but the last
return documents with all their columns; the last returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import decontamination, exact_dedup, language, simhash, tokens
from adpulse.llm.common import stored
from adpulse.llm.jobs import RANK_FILE
from adpulse.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without text in any language that the labels name."""
    return language.drop_rejected(docs, language.fit(docs))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_equal_texts(docs)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated by benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of each document, packed as unsigned 32-bit integers, and
    the hash of the text that they decode to."""
    ranks = tokens.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    # Stored in between, so that no task needs two Python workers.
    decoded = tokens.decode(stored(tokens.encode(docs, ranks), "encoded"), ranks)
    return decoded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("language", known_languages),
    ("exact copies", one_of_equal_texts),
    ("near-duplicates", one_of_near_duplicates),
    ("benchmark passages", without_benchmark_passages),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder. What each stage
    keeps is written once, as Parquet, and read by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
