"""Word counts over text columns.

Tokens are exploded in the scan stage and counted with a partial
aggregation before the shuffle, so frequent words (an advertiser on every
tenth line, "the" in prose) leave each task as one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.fields import split_fields

# Characters that separate words in prose: space, TAB, CR and LF.
WORD_SEPARATORS = "[ \t\r\n]+"


def token_count(lines: DataFrame, value: str = "value", sep: str = "\t") -> DataFrame:
    """How often each token occurs, where a line's tokens are its text split
    at ``sep``.

    With the default TAB separator, trailing empty tokens are dropped while
    leading and inner empty tokens count, and an empty line is one empty
    token. Tokens are exact text, so ``a b`` is one token.
    """
    if sep == "\t":
        tokens = split_fields(value)
    else:
        tokens = F.split(F.col(value), sep, -1)
    return lines.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(docs: DataFrame, text: str = "text", separators: str = WORD_SEPARATORS) -> DataFrame:
    """How often each word occurs, a word being a maximal run of characters
    other than the ``separators``. Words are exact text; NULL texts count
    nothing."""
    words = docs.select(F.explode(F.split(F.col(text), separators, -1)).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("count"))
