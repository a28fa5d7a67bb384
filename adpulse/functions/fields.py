"""Splitting TAB-separated lines into fields and parsing integer fields.

Log and report files are headerless text with positional, TAB-separated
fields. The tools that write and check these files split a line the way
Java's ``String.split`` does: trailing empty fields are dropped, so a line
ending in TABs has fewer fields than TABs suggest, an empty line has exactly
one empty field, and a line of TABs has none. Field counts decide whether a
line is well formed, so the split must follow the same rule exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.sql import ident, text

TAB = "\t"

# A decimal integer with an optional sign and nothing else: no spaces, no
# other digits than ASCII. "\z" anchors at the very end of the text.
INT_TEXT = r"^[+-]?[0-9]+\z"


def split_fields_sql(value: str) -> str:
    """SQL text of :func:`split_fields` for the SQL expression ``value``."""
    trimmed = f"TRIM(TRAILING {text(TAB)} FROM {value})"
    return (
        f"CASE WHEN {value} = '' THEN array('') "
        f"WHEN {trimmed} = '' THEN CAST(array() AS ARRAY<STRING>) "
        f"ELSE split({trimmed}, {text(TAB)}, -1) END"
    )


def split_fields(value: str) -> Column:
    """Split a line column at every TAB after removing trailing empty fields.

    ``""`` gives ``[""]``, ``"\t\t"`` gives ``[]`` and ``"a\t\tb\t"``
    gives ``["a", "", "b"]``. Leading and inner empty fields are kept.
    """
    return F.expr(split_fields_sql(ident(value)))


def field_sql(fields: str, position: int) -> str:
    """SQL text of the field at a 1-based position, NULL past the end."""
    return f"get({fields}, {position - 1})"


def field(fields: Column | str, position: int) -> Column:
    """Field at a 1-based position of a split line, NULL when the line is shorter."""
    return F.get(F.col(fields) if isinstance(fields, str) else fields, position - 1)


def int_sql(value: str, sql_type: str = "INT") -> str:
    """SQL text of :func:`parse_int32` (or a 64-bit parse with ``BIGINT``)."""
    return f"CASE WHEN {value} RLIKE {text(INT_TEXT)} THEN try_cast({value} AS {sql_type}) END"


def parse_int32(value: str) -> Column:
    """The 32-bit integer a text column spells, or NULL when it is not one.

    Accepts an optional sign and leading zeros (``+1`` and ``01`` are 1);
    rejects surrounding spaces, letters and values outside the int range.
    """
    return F.expr(int_sql(ident(value)))


def parse_int64(value: str) -> Column:
    """The 64-bit integer a text column spells, or NULL when it is not one."""
    return F.expr(int_sql(ident(value), "BIGINT"))
