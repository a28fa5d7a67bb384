"""Finding credentials in texts, and telling live ones from copied examples.

Patterns find the candidates. How many owners hold the same value then
separates them: an example from a manual is copied widely, while a live
credential stays with its owner, in however many repositories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.common import stored

# Kind, pattern with the value as its one group, least length of the value.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
LIVE = "live"
KINDS = (*(kind for kind, _, _ in PATTERNS), LIVE)

# A live-looking value mixes letters and digits and has this many different
# characters at least.
LIVE_CHARACTERS = 8


NO_SPANS = "CAST(array() AS array<struct<start: int, kind: int, end: int, length: int, hash: string, mixed: boolean>>)"


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _running_sums(widths: str, n: str) -> str:
    """SQL for the running sums of an array of ``n`` numbers. Each step adds
    the sum twice as far back, so ``log2(n)`` steps are enough."""
    return f"""
        aggregate(
            sequence(0, cast(ceil(log2({n})) AS int)),
            {widths},
            (sums, step) -> transform(sums, (x, i) -> x + coalesce(get(sums, i - shiftleft(1, step)), 0)))"""


def _matches(kind: int) -> str:
    """SQL for the spans of one kind in a ``text`` that has some, in code
    points.

    What lies between the matches and the matches themselves alternate, so
    their lengths add up to the positions.
    """
    _, pattern, least = PATTERNS[kind]
    quoted = _quoted(pattern)
    found = f"""
        arrays_zip(slice(split(text, {quoted}), 1, regexp_count(text, {quoted})),
                   regexp_extract_all(text, {quoted}, 0), regexp_extract_all(text, {quoted}, 1))"""
    ends = _running_sums("transform(found, x -> length(x.`0`) + length(x.`1`))", "size(found)")
    spans = f"""
        zip_with(found, {ends}, (x, end) -> struct(
            end - length(x.`1`) AS start, {kind} AS kind, end AS end, length(x.`2`) AS length, sha2(x.`2`, 256) AS hash,
            x.`2` RLIKE '[0-9]' AND x.`2` RLIKE '[A-Za-z]'
                AND size(array_distinct(split(x.`2`, ''))) >= {LIVE_CHARACTERS} AS mixed))"""
    return f"filter(transform(array({found}), found -> {spans})[0], s -> s.length >= {least})"


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "source", owner_col: str = "source") -> DataFrame:
    """The spans of all patterns in each document. Of the values themselves
    only hashes are kept."""
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        F.col(repository_col).alias("repository"),
        F.col(owner_col).alias("owner"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    found = [f"if(text RLIKE {_quoted(pattern)}, {_matches(i)}, {NO_SPANS})" for i, (_, pattern, _) in enumerate(PATTERNS)]
    return rows.select(
        "doc_id", "repository", "owner", F.xxhash64("text").alias("text_hash"), F.expr(f"array_sort(concat({', '.join(found)}))").alias("spans")
    )


def ownership(found: DataFrame) -> DataFrame:
    """How many repositories and owners hold each candidate value.

    A missing repository counts as one of its own, and where the owner is
    missing, each repository has another. Rows shrink to one for each value
    and place before they are counted.
    """
    repository = F.coalesce("repository", F.lit(""))
    owner = F.struct(F.coalesce("owner", F.lit("")), F.when(F.col("owner").isNull(), repository).otherwise(""))
    held = found.select(F.explode("spans.hash").alias("hash"), repository.alias("repository"), owner.alias("owner")).distinct()
    return held.groupBy("hash").agg(F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners"))


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", repository_col: str = "source", owner_col: str = "source") -> DataFrame:
    """The credentials in each document.

    Returns ``doc_id``, the counts ``n_assign``, ``n_access`` and ``n_hex``,
    ``base_sha256`` (the hash of the listed pattern spans), ``spans`` (all
    spans, as ``kind:start:end`` by start) and ``n_live``. A value that only
    one owner holds and that looks random adds a span of kind ``live`` over
    the value itself. A null text counts as empty; repeated rows are each
    listed; other columns are not read; an empty table gives an empty result.
    """
    found = stored(candidates(docs, id_col, text_col, repository_col, owner_col), "secret-candidates")
    private = ownership(found).filter("owners = 1").select("hash")
    live = (
        found.select("doc_id", "text_hash", F.explode("spans").alias("s"))
        .filter("s.mixed")
        .select("doc_id", "text_hash", "s.*")
        .join(private, "hash")
        .groupBy("doc_id", "text_hash")
        .agg(
            F.collect_set(F.struct((F.col("end") - F.col("length")).alias("start"), F.lit(len(PATTERNS)).alias("kind"), F.col("end"))).alias("live")
        )
        .select(F.col("doc_id").alias("live_id"), F.col("text_hash").alias("live_text"), "live")
    )
    base = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    both = found.join(live, F.col("doc_id").eqNullSafe(F.col("live_id")) & (F.col("text_hash") == F.col("live_text")), "left")
    counts = [F.expr(f"CAST(size(filter(spans, s -> s.kind = {i})) AS long)").alias(f"n_{kind}") for i, (kind, _, _) in enumerate(PATTERNS)]
    return both.select(
        "doc_id",
        *counts,
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.when(F.col("live").isNull(), base).otherwise(F.array_sort(F.concat(base, "live")))).alias("spans"),
        F.when(F.col("live").isNull(), 0).otherwise(F.size("live")).cast("long").alias("n_live"),
    )
