"""Rendering values as the TAB-separated text lines reports are stored in,
and reading names out of file paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.sql import ident, text

# Characters that would break a TAB-separated line into other fields or lines.
_LINE_BREAKERS = "[\t\n\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def file_day(log_file: Column | str = "log_file") -> Column:
    """The day a daily log file covers: the eight characters after the last
    ``ad_`` in its path (``/logs/h1/ad_20190103.txt`` -> ``20190103``).
    NULL when the path has no ``ad_``."""
    lf = _col(log_file)
    return F.when(lf.contains("ad_"), F.substring(F.substring_index(lf, "ad_", -1), 1, 8))


def _positional_sql(x: str, decimals: int) -> str:
    text = f"format_string('%.{decimals}f', CAST({x} AS DOUBLE))"
    return f"concat({text}, '.0')" if decimals == 0 else text


def _scientific_sql(x: str, decimals: int) -> str:
    text = f"format_string('%.{decimals}e', CAST({x} AS DOUBLE))"
    mantissa = f"substring_index({text}, 'e', 1)"
    if decimals == 0:
        mantissa = f"concat({mantissa}, '.0')"
    exponent = f"CAST(CAST(substring_index({text}, 'e', -1) AS INT) AS STRING)"
    return f"concat({mantissa}, 'E', {exponent})"


def _first_round_trip(x: str, candidates: list[str]) -> str:
    return "coalesce(" + ", ".join(f"CASE WHEN CAST({c} AS FLOAT) = {x} THEN {c} END" for c in candidates) + ")"


def float_text(column: str) -> Column:
    """A 32-bit float column as the shortest decimal text that reads back as
    the same float, with at least one digit after the point.

    Values from 0.001 up to 10^7 are written positionally (``0.46341464``,
    ``2.0``); smaller and larger non-zero values as ``m.mmmE-n``
    (``2.0E-4``). Zero is ``0.0``. This is the form in which Java programs
    print floats, so text reports stay comparable with earlier ones.

    Candidates with ever more digits are tried in order and the first that
    reads back wins. The expression is built as one SQL expression, which
    keeps it cheap to construct.
    """
    x = f"CAST(`{column}` AS FLOAT)"
    # A float has at most 9 significant digits; below 0.01 positional text
    # needs two more decimals for the leading zeros.
    positional = _first_round_trip(x, [_positional_sql(x, k) for k in range(12)])
    scientific = _first_round_trip(x, [_scientific_sql(x, k) for k in range(9)])
    return F.expr(
        f"CASE WHEN {x} IS NULL THEN CAST(NULL AS STRING) WHEN {x} = 0 THEN '0.0' "
        f"WHEN abs({x}) >= 0.001 AND abs({x}) < 10000000 THEN {positional} "
        f"ELSE {scientific} END"
    )


def tsv_line(
    columns: Sequence[str],
    null_text: str | Sequence[str] = "",
    check: bool = True,
) -> Column:
    """Join column values with single TABs into one headerless text line.

    ``null_text`` is what a NULL is written as, one text for all columns or
    one per column. Integers are written in plain decimal. With ``check`` the
    line fails the job when a value holds a TAB or a line break, since the
    text format has no escaping and such a value would corrupt the file.
    """
    cols = list(columns)
    nulls = [null_text] * len(cols) if isinstance(null_text, str) else list(null_text)
    if len(nulls) != len(cols):
        raise ValueError("null_text needs one entry per column")
    values = [f"coalesce(CAST({ident(c)} AS STRING), {text(n)})" for c, n in zip(cols, nulls)]
    line = f"concat_ws({text(chr(9))}, {', '.join(values)})"
    if not check:
        return F.expr(line)
    bad = " OR ".join(f"{v} RLIKE {text(_LINE_BREAKERS)}" for v in values)
    message = text("a value holds a TAB or a line break and cannot be written as TAB-separated text")
    return F.expr(f"CASE WHEN {bad} THEN raise_error({message}) ELSE {line} END")
