"""Column expressions: line splitting, integer parsing, click rate,
terminal types and text rendering."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adpulse.functions import click_rate, file_day, float_text, parse_int32, split_fields, terminal_type, tsv_line


def _one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_split_drops_trailing_empty_fields_like_java(spark):
    rows = [("",), ("\t\t",), ("a\t\tb\t",), ("\ta",), ("a",), ("a\t\t",), ("a b\tc",)]
    got = _one(spark, split_fields("v"), rows, "v string")
    assert got == [[""], [], ["a", "", "b"], ["", "a"], ["a"], ["a"], ["a b", "c"]]


def test_parse_int32_is_strict(spark):
    rows = [("1",), ("+1",), ("01",), ("-7",), (" 1",), ("1 ",), ("x",), ("",), ("99999999999",), ("2147483647",), ("1.0",)]
    got = _one(spark, parse_int32("v"), rows, "v string")
    assert got == [1, 1, 1, -7, None, None, None, None, None, 2147483647, None]


def test_click_rate_is_float_of_sums(spark):
    rows = [(1025, 475), (0, 3), (1, 2), (3, 1), (0, 0)]
    df = spark.createDataFrame(rows, "pv bigint, click bigint").select(click_rate("click", "pv").alias("r"))
    df = df.select("r", float_text("r").alias("t"))
    assert df.schema["r"].dataType.typeName() == "float"
    assert [r.t for r in df.collect()] == ["0.46341464", "0.0", "2.0", "0.33333334", "0.0"]


def test_terminal_type_exact_text(spark):
    codes = ["1.1", "1.2", "2.1", "2.2", "4.1", "3.1", "5.1", "6.1", "9.9", " 1.1", "3.1 ", "1.10", "", None]
    got = _one(spark, terminal_type("c"), [(c,) for c in codes], "c string")
    assert got == ["Mobile"] * 5 + ["PC", "WeChat", "WeChat"] + ["Other"] * 6


def test_file_day(spark):
    rows = [("/logs/h1/ad_20190103.txt",), ("/logs/ad_x/ad_20190105.txt",), ("/logs/h/other.txt",)]
    assert _one(spark, file_day("p"), rows, "p string") == ["20190103", "20190105", None]


def _java_float_text(x: np.float32) -> str:
    if x == 0:
        return "0.0"
    if 1e-3 <= abs(x) < 1e7:
        text = np.format_float_positional(x, unique=True, trim="0")
        return text + "0" if text.endswith(".") else text
    mantissa, exponent = np.format_float_scientific(x, unique=True, trim="0").split("e")
    if mantissa.endswith("."):
        mantissa += "0"
    return f"{mantissa}E{int(exponent)}"


@settings(max_examples=5, deadline=None)
@given(
    st.lists(st.integers(0, 0x7F7FFFFF), min_size=20, max_size=60),
    st.lists(st.tuples(st.integers(0, 10**6), st.integers(1, 10**6)), min_size=20, max_size=60),
)
def test_float_text_is_shortest_round_trip(spark, bits, ratios):
    values = list(np.array(bits, dtype=np.uint32).view(np.float32))
    values += [np.float32(np.float32(c) / np.float32(p)) for c, p in ratios]
    values += [np.float32(v) for v in (2.0e-4, 1.17549435e-38, 12345678.0, 0.001, 0.46341464, 1.0)]
    rows = [(float(v),) for v in values]
    df = spark.createDataFrame(rows, "x double").select(F.col("x").cast("float").alias("f"))
    got = [(r.f, r.t) for r in df.select("f", float_text("f").alias("t")).collect()]
    for f, text in got:
        assert text == _java_float_text(np.float32(f)), (f, text)
        assert np.float32(float(text)) == np.float32(f)


def test_tsv_line_nulls_and_check(spark):
    df = spark.createDataFrame([("a", None, 3), (None, "b", None)], "x string, y string, n bigint")
    lines = [r[0] for r in df.select(tsv_line(["x", "y", "n"], null_text=["", "null", ""])).collect()]
    assert lines == ["a\tnull\t3", "\tb\t"]
    bad = spark.createDataFrame([("a\tb",)], "x string").select(tsv_line(["x"]).alias("l"))
    with pytest.raises(Exception):
        bad.collect()


def _java_split(line: str) -> list[str]:
    if line == "":
        return [""]
    parts = line.split("\t")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _java_int(text: str):
    import re

    if not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    value = int(text)
    return value if -(2**31) <= value < 2**31 else None


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet=["a", "\t", " ", "b", "é"], max_size=12), min_size=30, max_size=60))
def test_split_matches_java_split(spark, lines):
    got = _one(spark, split_fields("v"), [(v,) for v in lines], "v string")
    assert got == [_java_split(v) for v in lines]


@settings(max_examples=3, deadline=None)
@given(st.lists(st.text(alphabet=["0", "1", "9", "+", "-", " ", "x"], max_size=12), min_size=30, max_size=60))
def test_parse_int32_matches_java(spark, texts):
    texts += ["2147483647", "2147483648", "-2147483648", "-2147483649", "0000000000001"]
    got = _one(spark, parse_int32("v"), [(v,) for v in texts], "v string")
    assert got == [_java_int(v) for v in texts]
