"""Terminal types: which kind of device a terminal code belongs to."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.sql import ident, text

# Terminal codes and their type: Android phone, iPhone, Android tablet, iPad and
# mobile web are Mobile; a computer is PC; mini program and official account are
# WeChat. Codes are matched as exact text.
TERMINAL_TYPES: Mapping[str, str] = {
    "1.1": "Mobile",
    "1.2": "Mobile",
    "2.1": "Mobile",
    "2.2": "Mobile",
    "4.1": "Mobile",
    "3.1": "PC",
    "5.1": "WeChat",
    "6.1": "WeChat",
}

# Label for every code that is not in the table, including empty codes.
OTHER = "Other"

# Every report lists the types in this order.
TERMINAL_TYPE_NAMES: tuple[str, ...] = ("Mobile", "PC", "WeChat", OTHER)


def terminal_type_sql(
    code: str, mapping: Mapping[str, str] = TERMINAL_TYPES, unknown: str = OTHER
) -> str:
    """SQL text of :func:`terminal_type` for the SQL expression ``code``."""
    by_type: dict[str, list[str]] = {}
    for c, t in mapping.items():
        by_type.setdefault(t, []).append(c)
    branches = " ".join(
        f"WHEN {code} IN ({', '.join(text(c) for c in codes)}) THEN {text(t)}" for t, codes in by_type.items()
    )
    return f"CASE {branches} ELSE {text(unknown)} END" if branches else text(unknown)


def terminal_type(
    terminal_id: str = "terminal_id",
    mapping: Mapping[str, str] = TERMINAL_TYPES,
    unknown: str = OTHER,
) -> Column:
    """The terminal type of a code column, compared as exact text.

    ``" 1.1"`` and ``"1.10"`` are not ``"1.1"``; they and NULL get ``unknown``.
    """
    return F.expr(terminal_type_sql(ident(terminal_id), mapping, unknown))
