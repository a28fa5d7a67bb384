"""The text operators applied to the tables of a data folder.

Each job takes the session and a folder and returns a table with one row for
each document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm import decontamination, exact_dedup, language, repeats, scoring, secrets, sharding, simhash, token_files, tokens, warc
from adpulse.llm.common import new_folder
from adpulse.sources.tables import read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document, live-looking ones marked. A document's
    source stands for both its repository and its owner."""
    return secrets.scan_secrets(read_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Count and hash of each document's tokens, and hash of the decoded text."""
    ranks = tokens.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    decoded = tokens.decode(tokens.encode(read_table(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    return decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, by models that have not seen a third of
    the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    models = language.fit(docs.filter(~held_out))
    return language.identify(docs, models, keep=held_out.alias("held_out"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash and group of near-duplicates of each document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, the one that stays of all with an equal text."""
    return exact_dedup.equal_texts(read_table(spark, data_dir, "documents"))


def page_archive(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Archive all pages and list the records as read back from the archives.

    ``folder`` defaults to a new one in the session's shared folder.
    """
    folder = folder or new_folder(spark, "archives")
    warc.write_archives(warc.with_originals(read_table(spark, data_dir, "pages")), folder)
    page = lambda column: F.regexp_extract(column, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return warc.read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"), "problem"
    )


def document_target_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each document resembles those labelled as of good quality."""
    good = read_table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    return scoring.score_documents(read_table(spark, data_dir, "documents"), good)


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """All documents in shards of near equal bytes."""
    placed = sharding.shard_by_bytes(read_table(spark, data_dir, "documents"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_token_files(spark: SparkSession, data_dir: str, folder: str | None = None, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files and list the
    documents as read back from them.

    ``folder`` defaults to a new one in the session's shared folder.
    """
    folder = folder or new_folder(spark, "token-ids")
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        tokenizer = file.read()
    token_files.write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer, END_ID)
    return token_files.read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
