"""Word counts over a text corpus (table ``documents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.functions.text import tsv_line
from adpulse.operators.words import word_count
from adpulse.sinks.text import write_lines
from adpulse.sources.tables import read_table


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word occurs across all documents, words being runs of
    characters other than space, TAB, CR and LF, compared as exact text."""
    return word_count(read_table(spark, data_dir, "documents"))


DOCUMENT_WORD_COUNT_SQL = r"""SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_split_to_array(text, '[ \t\r\n]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word"""


def write_document_word_count(spark: SparkSession, data_dir: str, out: str) -> None:
    """Write ``word TAB count`` lines, replacing earlier output."""
    counts = document_word_count(spark, data_dir)
    write_lines(counts.select(tsv_line(["word", "count"]).alias("line")), out)
