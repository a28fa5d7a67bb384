"""Writing column expressions as Spark SQL text.

Expressions with many parts (a CASE over all terminal codes, a line of
eleven rendered fields) are written as SQL text and turned into one column
with a single ``F.expr`` call: the plan is the same as with the Column API,
and it is built without hundreds of calls into the JVM.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """A column name quoted for SQL text."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal for SQL text; backslashes and quotes are escaped, so
    the literal holds exactly ``value``."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("\t", "\\t").replace("\n", "\\n").replace("\r", "\\r")
    return f"'{escaped}'"
