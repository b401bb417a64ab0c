"""Fragments for the reference SQL kept beside operators.

The SQL is written for DuckDB over the estate tables registered as views under their names, and
states independently (with string positions, not regexes) what an operator returns.
"""

from __future__ import annotations

from .keyspace import STYLE_ALPHABETS


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def scope_sql(key: str, style: str, length: int = 2) -> str:
    """DuckDB predicate: the first ``length`` characters of ``key`` all belong to the style's alphabet."""
    a = quote(STYLE_ALPHABETS[style])
    checks = " AND ".join(f"strpos({a}, substr({key}, {i}, 1)) > 0" for i in range(1, length + 1))
    return f"(length({key}) >= {length} AND {checks})"


def styles_sql(alias: str = "s") -> str:
    """A VALUES list of (style, alphabet) named ``alias``."""
    rows = ", ".join(f"({quote(s)}, {quote(a)})" for s, a in STYLE_ALPHABETS.items())
    return f"(VALUES {rows}) AS {alias}(style, alpha)"
