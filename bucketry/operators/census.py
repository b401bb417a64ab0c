"""Per-bucket census of the objects table: totals, bytes by prefix, largest objects, metadata
names and size quantiles.

Everything here is an algebraic or sketch aggregate (count, sum, percentile sketch), so a hot
bucket or prefix is combined map-side before the shuffle and never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keyspace import DEFAULT_STYLE, key_prefix, in_scope
from ..functions.sqltext import scope_sql
from ..sources import estate


def bucket_totals(objects_df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Objects, bytes, empty objects and objects with metadata per registered bucket (zeros if none)."""
    size = estate.content_size()
    totals = objects_df.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("objects"),
        F.sum(size).alias("bytes"),
        F.count_if(size == 0).alias("empty_objects"),
        F.count_if(F.coalesce(F.size("metadata"), F.lit(-1)) > 0).alias("with_metadata"),
    )
    return stores_df.select("bucket").join(totals, "bucket", "left").select(
        "bucket",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in ("objects", "bytes", "empty_objects", "with_metadata")
        ],
    )


def bucket_totals_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return bucket_totals(estate.objects(spark, data_dir), estate.stores(spark, data_dir))


def bytes_by_prefix(objects_df: DataFrame, style: str = DEFAULT_STYLE) -> DataFrame:
    """Objects and bytes per bucket and two-character key prefix, covering every key.

    ``in_scope`` says whether shards of ``style`` can see the prefix at all.
    """
    return (
        objects_df.groupBy("bucket", key_prefix("key").alias("prefix"))
        .agg(F.count(F.lit(1)).alias("objects"), F.sum(estate.content_size()).cast("bigint").alias("bytes"))
        .select("bucket", "prefix", "objects", "bytes", in_scope("prefix", style).alias("in_scope"))
    )


def bytes_by_prefix_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return bytes_by_prefix(estate.objects(spark, data_dir))


def top_largest_objects(objects_df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest objects of each bucket, ties broken by key in code-point order.

    A ``row_number() <= k`` filter lets Spark insert a partial per-partition top-k before the
    shuffle, so a hot bucket sends at most ``k`` rows per input partition to its final task.
    """
    ranked = objects_df.select("bucket", "key", estate.content_size().alias("size")).withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("bucket").orderBy(F.col("size").desc(), F.col("key").asc())),
    )
    return ranked.where(F.col("rank") <= k).select(
        "bucket", F.col("rank").cast("int").alias("rank"), "key", "size"
    )


def top_largest_objects_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_largest_objects(estate.objects(spark, data_dir))


def metadata_key_census(objects_df: DataFrame) -> DataFrame:
    """Per bucket and metadata name (as stored): objects carrying it, distinct values, blank values."""
    entries = objects_df.select("bucket", F.explode("metadata").alias("name", "value"))
    return entries.groupBy("bucket", "name").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_if(F.coalesce(F.col("value"), F.lit("")).rlike(r"^\s*$")).alias("blank_values"),
    )


def metadata_key_census_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return metadata_key_census(estate.objects(spark, data_dir))


def approx_size_quantiles(objects_df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 content length per bucket from mergeable quantile sketches.

    Each result is an actual size whose rank is within ``n / accuracy`` of the exact rank.
    """
    q = F.percentile_approx(estate.content_size(), [0.5, 0.9, 0.99], accuracy)
    return objects_df.groupBy("bucket").agg(q.alias("q")).select(
        "bucket", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_size_quantiles_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_size_quantiles(estate.objects(spark, data_dir))


BUCKET_TOTALS_SQL = """
SELECT s.bucket,
  CAST(count(o.key) AS BIGINT) AS objects,
  CAST(coalesce(sum(octet_length(o.content)), 0) AS BIGINT) AS bytes,
  CAST(count(o.key) FILTER (WHERE octet_length(o.content) = 0) AS BIGINT) AS empty_objects,
  CAST(count(o.key) FILTER (WHERE cardinality(o.metadata) > 0) AS BIGINT) AS with_metadata
FROM stores s LEFT JOIN objects o ON o.bucket = s.bucket
GROUP BY s.bucket
"""

BYTES_BY_PREFIX_SQL = f"""
SELECT bucket, substr(key, 1, 2) AS prefix, CAST(count(*) AS BIGINT) AS objects,
  CAST(sum(octet_length(content)) AS BIGINT) AS bytes, {scope_sql('substr(key, 1, 2)', 'all')} AS in_scope
FROM objects GROUP BY bucket, substr(key, 1, 2)
"""

TOP_LARGEST_OBJECTS_SQL = """
SELECT bucket, CAST(rank AS INT) AS rank, key, size FROM (
  SELECT bucket, key, CAST(octet_length(content) AS BIGINT) AS size,
         row_number() OVER (PARTITION BY bucket ORDER BY octet_length(content) DESC, key COLLATE "binary" ASC) AS rank
  FROM objects) WHERE rank <= 10
"""

METADATA_KEY_CENSUS_SQL = """
WITH e AS (
  SELECT bucket, unnest(map_keys(metadata)) AS name, unnest(map_values(metadata)) AS value
  FROM objects WHERE metadata IS NOT NULL
)
SELECT bucket, name, CAST(count(*) AS BIGINT) AS objects, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
  CAST(count(*) FILTER (WHERE regexp_full_match(coalesce(value, ''), '[\\s\\x0B]*')) AS BIGINT) AS blank_values
FROM e GROUP BY bucket, name
"""
