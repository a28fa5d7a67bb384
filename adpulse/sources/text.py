"""Reading raw text files line by line, with the file and line number of
every line.

Spark's text source splits large files into blocks read by separate tasks,
so a line's number within its file is not known to the task reading it.
Lines are therefore read with a key, their block and place, and numbered
when needed: every block counts its lines once (a small table, one row per
block), and a running sum over each file's blocks gives the lines before
each. Jobs that need the numbers of few lines, such as malformed ones, number
those alone, and all other lines stay in the task that reads them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.functions.fields import field, split_fields


def _reader(spark: SparkSession, fmt: str, file_glob: str | None, recursive: bool):
    reader = spark.read.format(fmt)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader


def read_keyed_lines(
    spark: SparkSession, paths: str | Sequence[str], file_glob: str | None = None, recursive: bool = False
) -> DataFrame:
    """Read text files as rows ``(file, block, place, value)``, in one narrow
    pass. :func:`with_line_numbers` turns block and place into line numbers."""
    path_list = [paths] if isinstance(paths, str) else list(paths)
    return _reader(spark, "text", file_glob, recursive).load(path_list).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value"),
    )


def with_line_numbers(rows: DataFrame, lines: DataFrame, file_col: str = "file") -> DataFrame:
    """Put ``line_no`` (from 1 within each file) in the place of ``block`` and
    ``place``.

    ``rows`` are all or some of the keyed ``lines``. Only ``rows`` are joined
    with the blocks' offsets; ``lines`` are counted where they are read.
    """
    blocks = lines.groupBy(file_col, "block").agg(F.count(F.lit(1)).alias("_lines"), F.min("place").alias("_first"))
    earlier = Window.partitionBy(file_col).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_lines").over(earlier), F.lit(0))
    offsets = blocks.select(file_col, "block", (before - F.col("_first") + 1).alias("_offset"))
    line_no = (F.col("place") + F.col("_offset")).cast("bigint").alias("line_no")
    rest = [c for c in rows.columns if c not in (file_col, "block", "place")]
    return rows.join(offsets, [file_col, "block"]).select(file_col, line_no, *rest)


def read_text_lines(
    spark: SparkSession,
    paths: str | Sequence[str],
    file_glob: str | None = None,
    recursive: bool = False,
    number_lines: bool = True,
) -> DataFrame:
    """Read text files as rows ``(file, line_no, value)``.

    ``paths`` are files or folders; ``file_glob`` keeps only file names that
    match it (``ad_20190103.txt`` reads one day of a log folder and nothing
    else). Lines end at LF, CRLF or CR. ``line_no`` counts from 1 within each
    file; with ``number_lines=False`` it is left out, which saves one pass and
    a join.
    """
    keyed = read_keyed_lines(spark, paths, file_glob, recursive)
    return with_line_numbers(keyed, keyed) if number_lines else keyed.select("file", "value")


def read_tsv(spark: SparkSession, paths: str | Sequence[str], schema) -> DataFrame:
    """Read headerless TAB-separated text written by an earlier job, fields
    by position into the columns of ``schema``; extra fields are ignored and
    missing or unparsable fields are NULL. Floats read back exactly from
    their shortest text."""

    lines = read_text_lines(spark, paths, number_lines=False)
    fields = split_fields("value")
    cols = []
    for i, f in enumerate(schema.fields, start=1):
        text = field(fields, i)
        cols.append((text if f.dataType.typeName() == "string" else text.try_cast(f.dataType)).alias(f.name))
    return lines.select(*cols)
