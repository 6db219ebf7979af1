"""Wildcard patterns of a keyed store, as used by key scans and pattern subscriptions.

Rules: ``*`` matches any run of characters, ``?`` exactly one, ``[...]`` one character of a
class (``[^...]`` negates it, ``a-z`` is a range), and a backslash makes the next character
literal. Matching is case-sensitive and covers the whole key.

Patterns are translated to anchored Java regular expressions once per distinct pattern; the
match itself runs as Spark's built-in ``rlike``. A pattern that is a literal prefix followed
by a single trailing ``*`` becomes ``startswith``, which Parquet scans can push down.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _literal(ch: str) -> str:
    """One character as a literal of a Java regular expression."""
    if ch.isalnum():
        return ch
    if ord(ch) < 128:
        return "\\" + ch
    return "\\x{%x}" % ord(ch)


def _class_literal(ch: str) -> str:
    if ch in "\\[]^-&":
        return "\\" + ch
    return _literal(ch) if not ch.isalnum() else ch


def glob_to_regex(pattern: str) -> str:
    """Anchored Java regular expression equivalent to the wildcard ``pattern``."""
    out = ["(?s)\\A"]
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "\\" and i + 1 < n:
            i += 1
            out.append(_literal(pattern[i]))
        elif ch == "[":
            j = i + 1
            negate = j < n and pattern[j] == "^"
            if negate:
                j += 1
            items: list[str] = []
            closed = False
            while j < n:
                c = pattern[j]
                if c == "]":
                    closed = True
                    break
                if c == "\\" and j + 1 < n:
                    items.append(_class_literal(pattern[j + 1]))
                    j += 2
                    continue
                if j + 2 < n and pattern[j + 1] == "-" and pattern[j + 2] != "]":
                    lo, hi = sorted((c, pattern[j + 2]))
                    items.append(f"{_class_literal(lo)}-{_class_literal(hi)}")
                    j += 3
                    continue
                items.append(_class_literal(c))
                j += 1
            if not closed:
                out.append(_literal("["))
            else:
                body = "".join(items)
                if not body:
                    out.append("[^\\s\\S]" if not negate else "[\\s\\S]")
                else:
                    out.append(("[^" if negate else "[") + body + "]")
                i = j
        else:
            out.append(_literal(ch))
        i += 1
    out.append("\\z")
    return "".join(out)


def literal_prefix(pattern: str) -> tuple[str, bool]:
    """The literal text before the first wildcard, and whether the rest is exactly one ``*``."""
    prefix = []
    i, n = 0, len(pattern)
    while i < n:
        ch = pattern[i]
        if ch == "\\" and i + 1 < n:
            prefix.append(pattern[i + 1])
            i += 2
            continue
        if ch in "*?[":
            return "".join(prefix), pattern[i:] == "*"
        prefix.append(ch)
        i += 1
    return "".join(prefix), False


def matches_glob(col: Column, pattern: str) -> Column:
    """Whether ``col`` matches the wildcard ``pattern`` (a literal parameter)."""
    prefix, only_star = literal_prefix(pattern)
    if only_star:
        return col.startswith(prefix)
    return col.rlike(glob_to_regex(pattern))


@F.pandas_udf(StringType())
def glob_regex(patterns: pd.Series) -> pd.Series:
    """Column form of :func:`glob_to_regex`, for patterns that are data; null stays null."""
    return patterns.map(lambda p: None if p is None else glob_to_regex(p))


@F.pandas_udf(StringType())
def glob_prefix(patterns: pd.Series) -> pd.Series:
    """Column form of the literal prefix of each pattern; null stays null."""
    return patterns.map(lambda p: None if p is None else literal_prefix(p)[0])


def glob_suffix(patterns: str) -> Column:
    """Literal text that every match of each pattern in column ``patterns`` ends with; null stays null.

    It is what follows the last special character: no class or escape can reach beyond that.
    """
    return F.regexp_extract(patterns, r"[^*?\[\]\\]*\z", 0)
