"""Which keys each prefix style sees, and counts and listings scoped by style.

All of these are single scans of the objects table with built-in expressions: the style test is
an anchored regex evaluated inside whole-stage codegen, and counts are partial aggregates
combined after one shuffle of (bucket, key) or (bucket, prefix).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keyspace import (
    DEFAULT_STYLE,
    PREFIX_LENGTH,
    STYLES,
    filter_by_prefix,
    in_scope,
    key_prefix,
    out_of_scope_reason,
    STYLE_ALPHABETS,
    prefix_table,
    resolve_style,
    scope_flags,
)
from ..functions.sqltext import quote, scope_sql, styles_sql
from ..sources import estate


def distinct_keys(objects_df: DataFrame) -> DataFrame:
    """``bucket, key`` once per object; copies of one object collapse. Shuffles keys only."""
    return objects_df.select("bucket", "key").dropDuplicates(["bucket", "key"])


def keys_by_style(objects_df: DataFrame, styles=STYLES, length: int = PREFIX_LENGTH) -> DataFrame:
    """``style, bucket, key`` for every style that can see each object.

    Each distinct key is tested against every style in one pass and exploded into one row per
    style that sees it, so the table is scanned and deduplicated once, not once per style.
    """
    seen_by = F.array(*[F.when(in_scope("key", s, length), F.lit(s)) for s in styles])
    return (
        distinct_keys(objects_df)
        .select(F.explode(seen_by).alias("style"), "bucket", "key")
        .where(F.col("style").isNotNull())
    )


def keys_by_style_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return keys_by_style(estate.objects(spark, data_dir))


def prefix_coverage(objects_df: DataFrame, length: int = PREFIX_LENGTH) -> DataFrame:
    """Each distinct key over all buckets, with one ``in_<style>`` flag per style."""
    return objects_df.select("key").distinct().select("key", *scope_flags("key", length))


def prefix_coverage_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return prefix_coverage(estate.objects(spark, data_dir))


def out_of_scope_keys(objects_df: DataFrame, style: str = DEFAULT_STYLE) -> DataFrame:
    """Objects no shard of ``style`` can see, with the first reason: 'short', 'first' or 'second'."""
    return (
        distinct_keys(objects_df)
        .where(~in_scope("key", style))
        .select("bucket", "key", out_of_scope_reason("key", style).alias("reason"))
    )


def out_of_scope_keys_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return out_of_scope_keys(estate.objects(spark, data_dir))


def empty_objects(objects_df: DataFrame, style: str = DEFAULT_STYLE) -> DataFrame:
    """Zero-byte objects, which some listing tools skip, and whether ``style`` sees them."""
    return (
        objects_df.where(F.octet_length("content") == 0)
        .select("bucket", "key")
        .dropDuplicates(["bucket", "key"])
        .select("bucket", "key", in_scope("key", style).alias("in_scope"))
    )


def empty_objects_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return empty_objects(estate.objects(spark, data_dir))


def count_objects(objects_df: DataFrame, stores_df: DataFrame, styles=STYLES) -> DataFrame:
    """In-scope keys of every registered bucket under every style, zeros included.

    One scan: each distinct key is tested against all styles at once and the flags are summed per
    bucket, so the six counts cost one aggregation, not six.
    """
    flags = distinct_keys(objects_df).select("bucket", *scope_flags("key"))
    sums = flags.groupBy("bucket").agg(
        *[F.sum(F.col(f"in_{s}").cast("bigint")).alias(s) for s in styles]
    )
    stacked = sums.select(
        "bucket",
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("style"), F.col(s).alias("objects")) for s in styles])
        ).alias("c"),
    ).select("bucket", "c.style", "c.objects")
    registry = stores_df.select(
        "bucket", F.explode(F.array(*[F.lit(s) for s in styles])).alias("style")
    )
    return registry.join(stacked, ["bucket", "style"], "left").select(
        "bucket", "style", F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects")
    )


def count_objects_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_objects(estate.objects(spark, data_dir), estate.stores(spark, data_dir))


def count_by_prefix(listing: DataFrame, spark: SparkSession, style: str, length: int = PREFIX_LENGTH) -> DataFrame:
    """Keys under every shard of ``style``, zeros included: ``ordinal, prefix, objects``.

    The listing is grouped by its leading characters (partial aggregation before the shuffle);
    the enumerated shards, whose count is known up front, are then joined on equality.
    """
    counts = (
        filter_by_prefix(listing, style, length)
        .groupBy(key_prefix("key", length).alias("prefix"))
        .agg(F.count(F.lit(1)).alias("objects"))
    )
    shards = F.broadcast(prefix_table(spark, style, length))
    return shards.join(counts, "prefix", "left").select(
        "ordinal", "prefix", F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects")
    )


def count_by_prefix_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = estate.bucket_listing(estate.objects(spark, data_dir), "scratch-fill")
    return count_by_prefix(listing, spark, "all")


def list_keys(listing: DataFrame, style: str | None = DEFAULT_STYLE, length: int = PREFIX_LENGTH) -> DataFrame:
    """The in-scope rows of a listing, keys exactly as stored."""
    resolve_style(style)
    return filter_by_prefix(listing, style, length)


def list_bucket_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = estate.bucket_listing(estate.objects(spark, data_dir), "landing-raw")
    return list_keys(listing, "all").select("key", "size")


def list_bucket_summary(objects_df: DataFrame, stores_df: DataFrame, style: str = DEFAULT_STYLE) -> DataFrame:
    """In-scope object count of each registered bucket, without returning keys."""
    counts = (
        filter_by_prefix(distinct_keys(objects_df), style)
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("objects"))
    )
    return stores_df.select("bucket").join(counts, "bucket", "left").select(
        "bucket", F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects")
    )


def list_bucket_summary_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_bucket_summary(estate.objects(spark, data_dir), estate.stores(spark, data_dir))


def list_all_objects(objects_df: DataFrame, style: str | None = DEFAULT_STYLE) -> DataFrame:
    """``bucket, key, size`` of every in-scope object of every bucket, each key once."""
    return filter_by_prefix(
        objects_df.select("bucket", "key", estate.content_size().alias("size")).dropDuplicates(["bucket", "key"]),
        style,
    )


def list_objects_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return list_all_objects(estate.objects(spark, data_dir))


_ALL = STYLE_ALPHABETS["all"]

KEYS_BY_STYLE_SQL = f"""
SELECT s.style, o.bucket, o.key
FROM (SELECT DISTINCT bucket, key FROM objects) o, {styles_sql()}
WHERE length(o.key) >= 2 AND strpos(s.alpha, substr(o.key, 1, 1)) > 0 AND strpos(s.alpha, substr(o.key, 2, 1)) > 0
"""

PREFIX_COVERAGE_SQL = "SELECT key, " + ", ".join(
    f"{scope_sql('key', s)} AS in_{s}" for s in STYLES
) + " FROM (SELECT DISTINCT key FROM objects)"

OUT_OF_SCOPE_KEYS_SQL = f"""
SELECT bucket, key,
  CASE WHEN length(key) < 2 THEN 'short'
       WHEN strpos({quote(_ALL)}, substr(key, 1, 1)) = 0 THEN 'first'
       ELSE 'second' END AS reason
FROM (SELECT DISTINCT bucket, key FROM objects)
WHERE NOT {scope_sql('key', 'all')}
"""

EMPTY_OBJECTS_SQL = f"""
SELECT DISTINCT bucket, key, {scope_sql('key', 'all')} AS in_scope
FROM objects WHERE octet_length(content) = 0
"""

COUNT_OBJECTS_SQL = f"""
SELECT st.bucket, s.style, CAST(count(o.key) AS BIGINT) AS objects
FROM stores st CROSS JOIN {styles_sql()}
LEFT JOIN (SELECT DISTINCT bucket, key FROM objects) o
  ON o.bucket = st.bucket AND length(o.key) >= 2
 AND strpos(s.alpha, substr(o.key, 1, 1)) > 0 AND strpos(s.alpha, substr(o.key, 2, 1)) > 0
GROUP BY st.bucket, s.style
"""

COUNT_BY_PREFIX_SQL = f"""
WITH a AS (SELECT {quote(_ALL)} AS alpha),
p AS (
  SELECT CAST(i AS BIGINT) AS ordinal,
         substr(alpha, CAST(i % 70 AS INT) + 1, 1) || substr(alpha, CAST(i // 70 AS INT) + 1, 1) AS prefix
  FROM range(4900) r(i), a
)
SELECT p.ordinal, p.prefix, CAST(count(k.key) AS BIGINT) AS objects
FROM p LEFT JOIN (SELECT DISTINCT key FROM objects WHERE bucket = 'scratch-fill') k
  ON substr(k.key, 1, 2) = p.prefix AND length(k.key) >= 2
GROUP BY p.ordinal, p.prefix
"""

LIST_BUCKET_SQL = f"""
SELECT DISTINCT key, CAST(octet_length(content) AS BIGINT) AS size
FROM objects WHERE bucket = 'landing-raw' AND {scope_sql('key', 'all')}
"""

LIST_BUCKET_SUMMARY_SQL = f"""
SELECT st.bucket, CAST(count(o.key) AS BIGINT) AS objects
FROM stores st LEFT JOIN (SELECT DISTINCT bucket, key FROM objects) o
  ON o.bucket = st.bucket AND {scope_sql('o.key', 'all')}
GROUP BY st.bucket
"""

LIST_OBJECTS_SQL = f"""
SELECT DISTINCT bucket, key, CAST(octet_length(content) AS BIGINT) AS size
FROM objects WHERE {scope_sql('key', 'all')}
"""
