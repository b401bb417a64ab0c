"""Prefix styles: the key-space shards every job is scoped and parallelized by.

A style is an ordered alphabet. At prefix length n its shards are all n-character strings over
the alphabet, and a key is *in scope* when its first n characters (Unicode code points) all
belong to the alphabet. Keys shorter than n, or starting with '/', a space, a non-ASCII character
and so on, are out of scope of every style.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The eight special characters of the widest style, in shard order.
SPECIALS = "!-_.*'()"

# Alphabet of each prefix style; within an alphabet, character order fixes each prefix's ordinal.
# Styles are listed from narrowest to widest, the order of the per-style columns in reports.
STYLE_ALPHABETS: dict[str, str] = {
    "numeric": "0123456789",
    "hex": "0123456789abcdef",
    "letters": "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "alphanumerics": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "nonnumeric": "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ!-_.*'()",
    "all": "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ!-_.*'()",
}

STYLES: tuple[str, ...] = tuple(STYLE_ALPHABETS)
DEFAULT_STYLE = "all"
PREFIX_LENGTH = 2
# Prefix tables are broadcast into joins; their size is alphabet ** length, known up front.
MAX_PREFIX_TABLE_ROWS = 2_000_000


def resolve_style(style: str | None) -> str | None:
    """Canonical style name. Names ignore case but not surrounding spaces; ``None`` means every key."""
    if style is None:
        return None
    if not isinstance(style, str) or style.lower() not in STYLE_ALPHABETS:
        raise ValueError(f"unknown prefix style {style!r}; expected one of {', '.join(STYLES)}")
    return style.lower()


def alphabet(style: str) -> str:
    return STYLE_ALPHABETS[resolve_style(style)]


def _char_class(chars: str) -> str:
    # Inside a Java regex character class a backslash before a non-letter is always literal.
    return "[" + "".join(c if c.isalnum() else "\\" + c for c in chars) + "]"


def scope_pattern(style: str, length: int = PREFIX_LENGTH) -> str:
    """Anchored Java regex matching keys in scope of ``style`` at ``length``."""
    if length < 1:
        raise ValueError("prefix length must be at least 1")
    return "^" + _char_class(alphabet(style)) + "{" + str(length) + "}"


def in_scope(key: Column | str, style: str | None, length: int = PREFIX_LENGTH) -> Column:
    """Boolean column: is ``key`` visible to the shards of ``style``? ``None`` sees every key."""
    key = F.col(key) if isinstance(key, str) else key
    if resolve_style(style) is None:
        return key.isNotNull()
    return key.rlike(scope_pattern(style, length))


def key_prefix(key: Column | str, length: int = PREFIX_LENGTH) -> Column:
    """The first ``length`` code points of the key (the whole key if shorter)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.substring(key, 1, length)


def filter_by_prefix(df: DataFrame, style: str | None, length: int = PREFIX_LENGTH, key: str = "key") -> DataFrame:
    """Keep the rows whose key a style's shards can see. A plain filter, so it fuses into the scan stage."""
    if resolve_style(style) is None:
        return df
    return df.where(in_scope(key, style, length))


def prefix_table(spark: SparkSession, style: str, length: int = PREFIX_LENGTH) -> DataFrame:
    """Every shard of a style: ``ordinal bigint, prefix string``.

    Ordinal j spells its prefix with the first character varying fastest:
    character i is ``A[(j div k^i) mod k]`` for an alphabet A of k characters.
    """
    chars = alphabet(style)
    k = len(chars)
    if length < 1:
        raise ValueError("prefix length must be at least 1")
    rows = k**length
    if rows > MAX_PREFIX_TABLE_ROWS:
        raise ValueError(f"{rows} prefixes of length {length} is too many to enumerate")
    ordinal = F.col("id")
    parts = [
        F.substring(F.lit(chars), (F.floor(ordinal / F.lit(k**i)) % F.lit(k) + 1).cast("int"), 1)
        for i in range(length)
    ]
    return spark.range(rows, numPartitions=1).select(
        ordinal.alias("ordinal"), F.concat(*parts).alias("prefix")
    )


def scope_flags(key: Column | str, length: int = PREFIX_LENGTH) -> list[Column]:
    """One ``in_<style>`` boolean per style, in style order."""
    return [in_scope(key, s, length).alias(f"in_{s}") for s in STYLES]


def out_of_scope_reason(key: Column | str, style: str = DEFAULT_STYLE) -> Column:
    """Why a key is invisible to ``style`` at length two: 'short', 'first', 'second', or null."""
    key = F.col(key) if isinstance(key, str) else key
    cls = _char_class(alphabet(style))
    return (
        F.when(F.length(key) < 2, F.lit("short"))
        .when(~F.substring(key, 1, 1).rlike("^" + cls + "$"), F.lit("first"))
        .when(~F.substring(key, 2, 1).rlike("^" + cls + "$"), F.lit("second"))
    )


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (tabs and newlines too, not just spaces)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / 86400).cast("int"))
