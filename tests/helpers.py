"""Comparing Spark results with DuckDB results and with expected rows."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame

TABLES = ("ad_log", "ad_log_lines", "daily_partials", "area_info", "report_lines", "documents")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _key(row: tuple) -> tuple:
    return tuple((v is None, "" if v is None else (repr(v) if isinstance(v, float) else v)) for v in row)


def _norm(row) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float) and math.isnan(v):
            out.append("nan")
        else:
            out.append(v)
    return tuple(out)


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((_norm(tuple(r)) for r in df.collect()), key=_key)


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return list(rel.columns), sorted((_norm(r) for r in rel.fetchall()), key=_key)


def assert_matches_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    actual = rows_of(df)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert a == e, f"{a} != {e}"
