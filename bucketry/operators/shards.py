"""Shard planning: find hot prefixes, cut a bucket's shards into byte-balanced task runs, and
split a skewed key space into shards of bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keyspace import DEFAULT_STYLE, PREFIX_LENGTH, alphabet, filter_by_prefix, key_prefix, prefix_table
from ..functions.sqltext import quote, scope_sql
from ..session import freeze
from ..sources import estate
from .scope import distinct_keys


def hot_prefixes(objects_df: DataFrame, style: str = DEFAULT_STYLE, factor: float = 10.0) -> DataFrame:
    """Shards holding more than ``factor`` times their bucket's mean keys per shard.

    ``share`` is the shard's fraction of the bucket's in-scope keys.
    """
    shards = len(alphabet(style)) ** PREFIX_LENGTH
    per_prefix = (
        filter_by_prefix(distinct_keys(objects_df), style)
        .groupBy("bucket", key_prefix("key").alias("prefix"))
        .agg(F.count(F.lit(1)).alias("objects"))
    )
    in_bucket = F.sum("objects").over(Window.partitionBy("bucket"))
    return (
        per_prefix.withColumn("total", in_bucket)
        .where(F.col("objects") > F.lit(factor) * F.col("total") / F.lit(shards))
        .select("bucket", "prefix", "objects", (F.col("objects") / F.col("total")).alias("share"))
    )


def hot_prefixes_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_prefixes(estate.objects(spark, data_dir))


def partition_plan(listing: DataFrame, spark: SparkSession, tasks: int, style: str = DEFAULT_STYLE) -> DataFrame:
    """Assign every shard, in shard order, to one of ``tasks`` contiguous runs of about equal bytes.

    A shard goes to task ``min(tasks - 1, floor(tasks * before / total))`` where ``before`` is the
    bytes of all earlier shards. The running sum is a window over the enumerated shard table,
    whose size (alphabet ** length) is known before the job runs.
    """
    if tasks < 1:
        raise ValueError("tasks must be at least 1")
    sizes = (
        filter_by_prefix(listing, style)
        .groupBy(key_prefix("key").alias("prefix"))
        .agg(F.count(F.lit(1)).alias("objects"), F.sum("size").alias("bytes"))
    )
    shards = F.broadcast(prefix_table(spark, style)).join(sizes, "prefix", "left").select(
        "ordinal",
        "prefix",
        F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )
    ordered = Window.orderBy("ordinal")
    before = F.coalesce(
        F.sum("bytes").over(ordered.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    total = F.sum("bytes").over(Window.partitionBy())
    task = F.when(total == 0, F.lit(0)).otherwise(
        F.least(F.lit(tasks - 1), F.floor(F.lit(tasks) * before / total))
    )
    return shards.select("prefix", "objects", "bytes", task.cast("int").alias("task"))


def partition_plan_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = estate.bucket_listing(estate.objects(spark, data_dir), "media-assets")
    return partition_plan(listing, spark, 16)


def balanced_shards(keys: DataFrame, target_shards: int = 200, levels_per_pass: int = 8) -> DataFrame:
    """Split a key space into prefix shards of at most ``T = ceil(keys / target_shards)`` keys.

    Shards start as first characters. A shard ``p`` with more than T keys is replaced by an
    exact shard holding only the key equal to ``p`` (if any) and one shard ``p + c`` per next
    character ``c``. Returns ``prefix, exact, objects`` per final non-empty shard.

    Counts never increase with prefix length, so a prefix of length l is a final shard exactly
    when it holds at most T keys and its parent holds more (or l = 1), and the oversized
    ("hot") prefixes of one length are disjoint: there are at most ``target_shards`` of them.
    Each pass counts ``levels_per_pass`` prefix lengths at once, only for keys under the hot
    prefixes of the previous pass. Hot prefixes are collected and broadcast; their number is
    bounded by ``target_shards`` per length, not by the data.
    """
    spark = keys.sparkSession
    frozen = freeze(keys.select("key").distinct())
    total = frozen.count()
    threshold = max(1, math.ceil(total / target_shards))
    results: list[DataFrame] = []
    hot_parents: list[str] | None = None
    first = 1
    while True:
        under = frozen
        if hot_parents is not None:
            parents = spark.createDataFrame([(p,) for p in hot_parents], "parent string")
            under = frozen.join(F.broadcast(parents), F.substring("key", 1, first - 1) == F.col("parent"), "left_semi")
        lengths = F.sequence(F.lit(first), F.least(F.length("key"), F.lit(first + levels_per_pass - 1)))
        prefixes = under.where(F.length("key") >= first).select(
            F.explode(F.transform(lengths, lambda n: F.substring(F.col("key"), 1, n))).alias("prefix")
        )
        counts = freeze(prefixes.groupBy("prefix").agg(F.count(F.lit(1)).alias("objects")))
        hot = [r.prefix for r in counts.where(F.col("objects") > threshold).select("prefix").collect()]
        hot_df = spark.createDataFrame([(p,) for p in hot], "hot string")
        small = counts.where(F.col("objects") <= threshold)
        # A small prefix is final when it starts the pass (its parent was hot) or its parent is hot.
        starts = small.where(F.length("prefix") == first)
        deeper = small.where(F.length("prefix") > first).join(
            F.broadcast(hot_df), F.substring("prefix", 1, F.length("prefix") - 1) == F.col("hot"), "left_semi"
        )
        results.append(starts.unionByName(deeper).select("prefix", F.lit(False).alias("exact"), "objects"))
        if hot:
            results.append(
                frozen.join(F.broadcast(hot_df), F.col("key") == F.col("hot"), "left_semi").select(
                    F.col("key").alias("prefix"), F.lit(True).alias("exact"), F.lit(1).cast("bigint").alias("objects")
                )
            )
        last = first + levels_per_pass - 1
        hot_parents = [p for p in hot if len(p) == last]
        if not hot_parents:
            break
        first = last + 1
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out.select("prefix", "exact", F.col("objects").cast("bigint"))


def balanced_shards_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return balanced_shards(estate.bucket_objects(estate.objects(spark, data_dir), "landing-raw"))


HOT_PREFIXES_SQL = f"""
WITH k AS (SELECT DISTINCT bucket, key FROM objects WHERE {scope_sql('key', 'all')}),
c AS (SELECT bucket, substr(key, 1, 2) AS prefix, count(*) AS objects FROM k GROUP BY 1, 2),
t AS (SELECT bucket, count(*) AS total FROM k GROUP BY 1)
SELECT c.bucket, c.prefix, CAST(c.objects AS BIGINT) AS objects, c.objects / t.total AS share
FROM c JOIN t USING (bucket) WHERE c.objects > 10 * t.total / 4900.0
"""

PARTITION_PLAN_SQL = f"""
WITH a AS (SELECT {quote(alphabet('all'))} AS alpha),
p AS (SELECT i AS ordinal, substr(alpha, CAST(i % 70 AS INT) + 1, 1) || substr(alpha, CAST(i // 70 AS INT) + 1, 1) AS prefix
      FROM range(4900) r(i), a),
k AS (SELECT DISTINCT key, octet_length(content) AS size FROM objects WHERE bucket = 'media-assets'),
s AS (SELECT p.ordinal, p.prefix, count(k.key) AS objects, coalesce(sum(k.size), 0) AS bytes
      FROM p LEFT JOIN k ON substr(k.key, 1, 2) = p.prefix AND length(k.key) >= 2 GROUP BY 1, 2),
w AS (SELECT *, coalesce(sum(bytes) OVER (ORDER BY ordinal ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(bytes) OVER () AS total FROM s)
SELECT prefix, CAST(objects AS BIGINT) AS objects, CAST(bytes AS BIGINT) AS bytes,
  CAST(CASE WHEN total = 0 THEN 0 ELSE least(15, floor(16 * before / total)) END AS INT) AS task
FROM w
"""
