"""Text tests used by the coupon rules, written as Spark SQL expression text.

Rules are assembled as SQL text and parsed once with ``F.expr``: a catalogue
of rules then costs one call into the JVM instead of hundreds, and the result
is the same built-in expression tree Catalyst would build from Column calls.
Every helper takes and returns SQL expression text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_str(value: str) -> str:
    """A SQL string literal for ``value`` (backslashes and quotes escaped)."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def any_of(conditions: list[str]) -> str:
    return "(" + " OR ".join(f"({c})" for c in conditions) + ")"


def all_of(conditions: list[str]) -> str:
    return "(" + " AND ".join(f"({c})" for c in conditions) + ")"


def lower(s: str) -> str:
    return f"lower({s})"


def squeeze(s: str) -> str:
    """Remove every space (U+0020 only; tabs and other blanks stay)."""
    return f"replace({s}, ' ', '')"


def description_key(s: str) -> str:
    """Lower-cased description with spaces removed, the containment match key."""
    return squeeze(lower(s))


def is_in(s: str, values: list[str]) -> str:
    return f"({s} IN ({', '.join(sql_str(v) for v in values)}))"


def _one_of(texts: list[str]) -> str:
    """Java regular expression of exactly these texts: one test compiles to far less code than one for each."""
    return "(?:" + "|".join(rf"\Q{t}\E" for t in texts) + ")"


def starts_any(s: str, prefixes: list[str]) -> str:
    return matches_whole(s, rf"\A{_one_of(prefixes)}")


def ends_any(s: str, suffixes: list[str]) -> str:
    return matches_whole(s, rf"{_one_of(suffixes)}\z")


def starts_any_ci(s: str, prefixes: list[str]) -> str:
    return starts_any(lower(s), [p.lower() for p in prefixes])


def ends_any_ci(s: str, suffixes: list[str]) -> str:
    return ends_any(lower(s), [p.lower() for p in suffixes])


def starts_or_ends_ci(s: str, prefixes: list[str], suffixes: list[str]) -> str:
    """Begins with one of the prefixes or ends with one of the suffixes, in one test."""
    begin, end = ([t.lower() for t in texts] for texts in (prefixes, suffixes))
    return matches_whole(lower(s), rf"(?:\A{_one_of(begin)}|{_one_of(end)}\z)")


def contains_ci(s: str, infix: str) -> str:
    return f"contains({lower(s)}, {sql_str(infix.lower())})"


def same_prefix(a: str, b: str, n: int) -> str:
    """First n characters agree (all of a shorter string)."""
    return f"(left({a}, {int(n)}) = left({b}, {int(n)}))"


def matches_whole(s: str, pattern: str) -> str:
    """Java regular expression test; anchor the pattern to match the whole text."""
    return f"({s} RLIKE {sql_str(pattern)})"


def col(sql: str) -> Column:
    """Parse SQL expression text into a Column."""
    return F.expr(sql)
