"""Turning raw log lines into the typed nine-column log table.

A line is split at TABs with trailing empty fields dropped. It is valid when
it has at least nine fields (extra fields are ignored) and its seventh field,
``view_type``, is empty or a 32-bit integer with an optional sign. Everything
else is malformed and gets a reason:

* ``too_few_fields`` - fewer than nine fields (cut lines, empty lines, a line
  whose last fields are empty);
* ``bad_view_type`` - ``view_type`` is text such as ``x`` or `` 1``, or does
  not fit 32 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.fields import field_sql, int_sql, split_fields, split_fields_sql
from adpulse.functions.sql import ident, text
from adpulse.schemas import LOG_FIELDS
from adpulse.sources.text import read_keyed_lines, with_line_numbers

N_FIELDS = len(LOG_FIELDS)
VIEW_TYPE_POSITION = LOG_FIELDS.index("view_type") + 1
ADVERTISER_POSITION = LOG_FIELDS.index("advertiser_id") + 1

TOO_FEW_FIELDS = "too_few_fields"
BAD_VIEW_TYPE = "bad_view_type"


def malformed_reason_sql(fields: str) -> str:
    """SQL text of the reason a split log line ``fields`` is malformed, NULL
    when it is valid."""
    view_type = field_sql(fields, VIEW_TYPE_POSITION)
    return (
        f"CASE WHEN {fields} IS NULL OR size({fields}) < {N_FIELDS} THEN {text(TOO_FEW_FIELDS)} "
        f"WHEN {view_type} <> '' AND ({int_sql(view_type)}) IS NULL THEN {text(BAD_VIEW_TYPE)} END"
    )


def check_lines(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``_fields`` (the split line) and ``reason`` (NULL when valid)."""
    return lines.withColumn("_fields", split_fields(value)).withColumn(
        "reason", F.expr(malformed_reason_sql("_fields"))
    )


def _typed_fields_sql() -> list[str]:
    parts = []
    for i, name in enumerate(LOG_FIELDS, start=1):
        f = field_sql("_fields", i)
        if name == "view_type":
            f = f"CAST(CASE WHEN {f} <> '' THEN {int_sql(f)} END AS INT)"
        parts.append(f"{text(name)}, {f}")
    return parts


def _rows_where(checked: DataFrame, keep: str, fields: list[str]) -> DataFrame:
    """The rows of ``checked`` where the SQL condition ``keep`` holds, with
    ``fields`` (pairs of name and SQL text) as columns.

    The rows are produced by a generator rather than a filter: a filter on
    ``reason`` would be pushed below the projection that splits the line and
    re-split it for every field the check reads, while a generator reads the
    fields split once per line.
    """
    row = f"named_struct({', '.join(fields)})"
    return checked.selectExpr(f"inline(CASE WHEN {keep} THEN array({row}) END)")


def _carried(carry: tuple[str, ...]) -> list[str]:
    return [f"{text(c)}, {ident(c)}" for c in carry]


def parse_log_lines(
    lines: DataFrame,
    value: str = "value",
    carry: tuple[str, ...] = ("log_file", "line_no"),
    on_malformed: str = "drop",
) -> DataFrame:
    """Parse raw log lines into typed rows.

    The result has the ``carry`` columns followed by the nine log fields;
    every field stays exact text except ``view_type``, which becomes an int
    (``01`` and ``+1`` give 1) and is NULL when the field is empty. Repeated
    lines give one row each.

    ``on_malformed="drop"`` leaves malformed lines out (see
    :func:`malformed_lines` for the quarantine); ``"fail"`` fails the job on
    the first malformed line.
    """
    if on_malformed not in ("drop", "fail"):
        raise ValueError("on_malformed must be 'drop' or 'fail'")
    keep = "reason IS NULL"
    if on_malformed == "fail":
        keep = f"CASE WHEN reason IS NOT NULL THEN raise_error(concat({text('malformed log line: ')}, reason)) ELSE true END"
    return _rows_where(check_lines(lines, value), keep, _carried(carry) + _typed_fields_sql())


def malformed_lines(
    lines: DataFrame, value: str = "value", carry: tuple[str, ...] = ("log_file", "line_no")
) -> DataFrame:
    """The quarantine: every malformed line with its ``carry`` columns, the
    text as read and the reason."""
    fields = _carried(carry) + [f"{text(value)}, {ident(value)}", "'reason', reason"]
    return _rows_where(check_lines(lines, value), "reason IS NOT NULL", fields)


def lines_with_fields(lines: DataFrame, n_fields: int = N_FIELDS, value: str = "value") -> DataFrame:
    """Lines that split into exactly ``n_fields`` fields, unchanged.

    Field contents are not checked: a line with two trailing TABs after nine
    fields is kept, a line whose last field is empty is not.
    """
    return lines.where(F.expr(f"size({split_fields_sql(ident(value))}) = {n_fields}"))


def advertiser_lines(
    lines: DataFrame, advertiser: str, n_fields: int = N_FIELDS, value: str = "value"
) -> DataFrame:
    """Well-formed lines whose advertiser field equals ``advertiser`` exactly.

    Case, spaces and Unicode matter and nothing is trimmed. Lines are kept
    verbatim, trailing TABs included; repeated lines stay.
    """
    split = split_fields_sql(ident(value))
    keep = f"size({split}) = {n_fields} AND {field_sql(split, ADVERTISER_POSITION)} = {text(advertiser)}"
    return lines.where(F.expr(keep))


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """The malformed lines with their file, line number and reason.

    Lines that were read with their keys instead of numbers are numbered
    here, the malformed ones alone.
    """
    if "line_no" in lines.columns:
        return malformed_lines(lines)
    malformed = malformed_lines(lines, carry=("log_file", "block", "place"))
    return with_line_numbers(malformed, lines, "log_file")


def read_log_files(spark, paths, file_day: str | None = None, number_lines: bool = True) -> DataFrame:
    """Read daily log text files as ``(log_file, line_no, value)`` rows, the
    form every line job takes.

    ``paths`` are files or folders, searched recursively. With ``file_day``
    only the files of that day (``ad_<day>.txt``) are listed and read, from
    every host folder. Without ``number_lines``, rows have the key ``block,
    place`` in the place of ``line_no``; reports need no more, and
    :func:`quarantined_lines` takes both.
    """
    glob = f"ad_{file_day}.txt" if file_day else None
    lines = read_keyed_lines(spark, paths, file_glob=glob, recursive=True).withColumnRenamed("file", "log_file")
    return with_line_numbers(lines, lines, "log_file") if number_lines else lines
