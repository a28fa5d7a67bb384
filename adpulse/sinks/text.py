"""Writing reports as headerless text lines.

Text output has no header, quoting or escaping: each row is one line,
usually rendered with :func:`adpulse.functions.text.tsv_line`.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _full_path(spark: SparkSession, path: str, encoded: bool = False) -> str:
    """``path`` with its scheme, host and working folder filled in."""
    jvm = spark.sparkContext._jvm
    parsed = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(path) if encoded else path)
    store = parsed.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.makeQualified(parsed).toString().rstrip("/")


def refuse_input_overlap(df: DataFrame, *paths: str) -> None:
    """Fail when writing to one of ``paths`` would replace files ``df`` reads,
    or another of them.

    Overwriting a folder deletes it first, so writing a report over the
    folder its input comes from would destroy the input. Jobs call this with
    all of their outputs before the first write. Paths are compared as the
    file system resolves them, so relative ones and those without a scheme
    are recognised.
    """
    spark = df.sparkSession
    outputs = {p: _full_path(spark, p) for p in paths}
    names: dict[str, set[str]] = {}
    for file in df.inputFiles():
        folder, _, name = file.rpartition("/")
        names.setdefault(folder, set()).add(unquote(name))
    sources = {_full_path(spark, folder, encoded=True): files for folder, files in names.items()}
    for path, out in outputs.items():
        parent, _, name = out.rpartition("/")
        if any(f"{source}/".startswith(f"{out}/") for source in sources) or name in sources.get(parent, ()):
            raise ValueError(f"output path {path} holds input files; choose another output path")
        if any(other != path and f"{held}/".startswith(f"{out}/") for other, held in outputs.items()):
            raise ValueError(f"output path {path} holds another output; choose separate ones")
    if len(set(paths)) < len(paths):
        raise ValueError("two outputs have the same path; choose separate ones")


def write_lines(
    df: DataFrame,
    path: str,
    line: str | Column = "line",
    mode: str = "overwrite",
    order_by: Sequence[str | Column] | None = None,
    single_file: bool = False,
) -> None:
    """Write one text line per row.

    ``mode="overwrite"`` replaces earlier output of the job;
    ``"errorifexists"`` fails without writing when the path exists. With
    ``single_file`` all lines go to one file, in ``order_by`` order when
    given: use it for small, ordered reports such as rankings.
    """
    refuse_input_overlap(df, path)
    value = F.col(line) if isinstance(line, str) else line
    out = df
    if single_file:
        out = out.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    out.select(value.alias("value")).write.mode(mode).text(path)


def write_tsv(
    df: DataFrame,
    path: str,
    columns: Sequence[str] | None = None,
    null_text: str | Sequence[str] = "",
    mode: str = "overwrite",
) -> None:
    """Write ``columns`` (all by default) as headerless TAB-separated lines.

    NULLs are written as ``null_text``; a value holding a TAB or a line
    break fails the job. ``mode`` is ``"overwrite"`` to replace earlier
    output or ``"errorifexists"`` to refuse an existing path.
    """
    from adpulse.functions.text import tsv_line

    cols = list(columns or df.columns)
    write_lines(df.select(tsv_line(cols, null_text).alias("line")), path, mode=mode)


# What Spark calls the folder of an empty partition value.
_NO_NAME = "__HIVE_DEFAULT_PARTITION__"

# Category names that appear unchanged in a folder name.
_PLAIN_NAME = re.compile(r"^[A-Za-z0-9_.\- ]+$")


def _make_folders(spark: SparkSession, folders: Sequence[str]) -> None:
    """Create each folder (and its parents) on its file system; existing
    folders are left as they are."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for folder in folders:
        p = jvm.org.apache.hadoop.fs.Path(folder)
        p.getFileSystem(conf).mkdirs(p)


def write_named_files(
    df: DataFrame, path: str, folder: str = "folder", file: str = "file", line: str = "line", order_by: Sequence[str] = ()
) -> None:
    """Write each ``file``'s lines as one plain text file under its own name,
    ``<path>/<folder>/<file>``, replacing all earlier output under ``path``.

    Spark names the files it writes after tasks. They are written to a folder
    for each name and moved to their names when all are complete. Characters
    that a file system may not take are written as ``%`` and their code; an
    empty folder name stands for ``path`` itself. Each file is written by one
    task, which suits reports of bounded size.
    """
    refuse_input_overlap(df, path)
    rows = df.select(F.col(line).alias("value"), F.col(folder).alias("folder"), F.col(file).alias("file"), *order_by)
    rows = rows.repartition("folder", "file").sortWithinPartitions("folder", "file", *(order_by or ["value"]))
    writer = rows.select("value", "folder", "file").write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy("folder", "file").text(path)

    jvm = df.sparkSession.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    root = hadoop_path(path)
    store = root.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration())

    def below(folder, prefix: str) -> list:
        return [f.getPath() for f in store.listStatus(folder) if f.getPath().getName().startswith(prefix)]

    parts = [p for above in below(root, "folder=") for named in below(above, "file=") for p in below(named, "part-")]
    for part in parts:
        named = part.getParent()
        name, above = (p.getName().partition("=")[2] for p in (named, named.getParent()))
        above = above.replace(".", "%2E") if not above.strip(".") else above
        target = root if above in ("", _NO_NAME) else hadoop_path(root, above)
        store.mkdirs(target)
        if not store.rename(part, hadoop_path(target, name)):
            raise OSError(f"cannot move a finished file to {target}/{name}")
        for emptied in (named, named.getParent()):
            if not store.listStatus(emptied):
                store.delete(emptied, False)


def write_by_category(
    df: DataFrame,
    path: str,
    by: str,
    line: str | Column = "line",
    one_file_per_category: bool = False,
    mode: str = "overwrite",
    categories: Sequence[str] | None = None,
    rebalance: bool = True,
) -> None:
    """Write lines into one folder per category, ``<path>/<by>=<value>/``.

    The category stays inside each line (render it into ``line``); the
    folder name repeats it. Rows are rebalanced on the category before the
    write, so each folder gets a few large files instead of one small file
    per input task, while adaptive execution splits a category holding most
    of the rows over many writers. ``one_file_per_category`` gathers each
    category into one file, which suits small reports. Without ``rebalance``
    each task writes what it reads and no row moves, which suits large outputs
    with few categories. Overwriting replaces all earlier categories.

    With ``categories``, every listed category gets its folder, an empty
    one when no row has it, so readers of the layout find the full set.
    """
    bad = [c for c in categories or () if not _PLAIN_NAME.match(c)]
    if bad:
        raise ValueError(f"category names must be plain letters, digits, spaces, '.', '_' or '-': {bad}")
    refuse_input_overlap(df, path)
    value = F.col(line) if isinstance(line, str) else line
    out = df.select(value.alias("value"), F.col(by))
    if one_file_per_category:
        out = out.repartition(by)
    elif rebalance:
        out = out.hint("rebalance", by)
    out.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(by).text(path)
    if categories:
        root = path.rstrip("/")
        _make_folders(df.sparkSession, [f"{root}/{by}={c}" for c in categories])
