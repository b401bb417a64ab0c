"""Fill planning: per-prefix quotas, deterministic new keys, and checksum verification.

A fill tops every shard of a style up to ``quota = ceil(count / shards)`` keys (64-bit; zero or
less creates nothing). Existing keys count whatever their size and surplus is never trimmed.
New keys are a prefix plus an id in 8-4-4-4-12 lower-case hex derived from a seed, the prefix and
a slot number, so a restarted fill proposes the same keys and skips the ones already written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.keyspace import PREFIX_LENGTH, alphabet, filter_by_prefix, key_prefix, prefix_table
from ..functions.payload import computed_crc, pattern_ok, payload, stored_crc
from ..functions.sqltext import quote
from ..sources import estate


def quota_for(count: int, shards: int) -> int:
    """Objects per shard: count divided by shards, rounded up; 0 for a count of zero or less."""
    if count <= 0:
        return 0
    return (count + shards - 1) // shards


def fill_plan(listing: DataFrame, spark: SparkSession, style: str, count: int, length: int = PREFIX_LENGTH) -> DataFrame:
    """``ordinal, prefix, existing, quota, to_create`` for every shard of the style."""
    shards = len(alphabet(style)) ** length
    quota = quota_for(count, shards)
    existing = (
        filter_by_prefix(listing, style, length)
        .groupBy(key_prefix("key", length).alias("prefix"))
        .agg(F.count(F.lit(1)).alias("existing"))
    )
    return (
        F.broadcast(prefix_table(spark, style, length))
        .join(existing, "prefix", "left")
        .select(
            "ordinal",
            "prefix",
            F.coalesce("existing", F.lit(0)).cast("bigint").alias("existing"),
            F.lit(quota).cast("bigint").alias("quota"),
        )
        .withColumn("to_create", F.greatest(F.col("quota") - F.col("existing"), F.lit(0)).cast("bigint"))
    )


def fill_plan_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = estate.bucket_listing(estate.objects(spark, data_dir), "scratch-fill")
    return fill_plan(listing, spark, "hex", 1000).select("prefix", "existing", "quota", "to_create")


def object_id(seed: str, prefix, slot) -> F.Column:
    """36-character id ``8-4-4-4-12`` from the MD5 of (seed, prefix, slot)."""
    h = F.md5(F.concat_ws(":", F.lit(seed), prefix, slot.cast("string")))
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def generate_keys(plan: DataFrame, listing: DataFrame, seed: str = "fill") -> DataFrame:
    """New ``prefix, key`` rows: exactly ``to_create`` per shard, none already in the listing.

    Candidates are slots ``0 .. quota-1`` of each shard with a deficit, generated by
    ``spark.range`` so they spread over all tasks. Keys a previous run already wrote are removed
    by an anti-join, and the first ``to_create`` remaining slots are kept. At most
    ``existing`` candidates can already exist, so ``quota`` candidates always suffice.
    """
    spark = plan.sparkSession
    needy = plan.where(F.col("to_create") > 0).select("ordinal", "prefix", "quota", "to_create")
    quota_row = plan.agg(F.max("quota").alias("q")).first()
    quota = int(quota_row.q or 0)
    if quota == 0:
        return spark.createDataFrame([], "prefix string, key string")
    shards = plan.agg(F.max("ordinal").alias("m")).first().m + 1
    slots = spark.range(shards * quota).select(
        F.floor(F.col("id") / quota).cast("bigint").alias("ordinal"), (F.col("id") % quota).alias("slot")
    )
    candidates = slots.join(F.broadcast(needy), "ordinal").select(
        "prefix", "slot", "to_create", F.concat(F.col("prefix"), object_id(seed, F.col("prefix"), F.col("slot"))).alias("key")
    )
    fresh = candidates.join(listing.select("key"), "key", "left_anti")
    rank = F.row_number().over(Window.partitionBy("prefix").orderBy("slot"))
    return fresh.withColumn("n", rank).where(F.col("n") <= F.col("to_create")).select("prefix", "key")


def generate_keys_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    listing = estate.bucket_listing(estate.objects(spark, data_dir), "scratch-fill")
    plan = fill_plan(listing, spark, "all", 10000)
    return generate_keys(plan, listing, seed="scratch-fill")


def generate_payloads(keys: DataFrame, size: int) -> DataFrame:
    """``key, content, metadata`` fill objects for the given keys: every object has the same bytes.

    The payload is a literal expression that Catalyst folds once. Content is bounded by Spark's
    binary limit (about 2 GiB); the fill job writes payloads on the executors instead.
    """
    return keys.select(
        "key", payload(size).alias("content"), F.create_map().cast("map<string,string>").alias("metadata")
    )


def verify_fill_checksums(objects_df: DataFrame) -> DataFrame:
    """Per object: size, stored and computed CRC, whether the byte pattern holds, and overall ok."""
    c = F.col("content")
    return objects_df.select(
        "key",
        estate.content_size().alias("size"),
        stored_crc(c).alias("stored_crc"),
        computed_crc(c).alias("computed_crc"),
        pattern_ok(c).alias("pattern_ok"),
    ).withColumn(
        "ok",
        F.coalesce(F.col("stored_crc") == F.col("computed_crc"), F.lit(False)) & F.col("pattern_ok"),
    )


def verify_fill_checksums_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return verify_fill_checksums(estate.bucket_objects(estate.objects(spark, data_dir), "scratch-fill"))


FILL_PLAN_SQL = f"""
WITH a AS (SELECT {quote(alphabet('hex'))} AS alpha),
p AS (SELECT substr(alpha, CAST(i % 16 AS INT) + 1, 1) || substr(alpha, CAST(i // 16 AS INT) + 1, 1) AS prefix
      FROM range(256) r(i), a),
c AS (SELECT p.prefix, count(k.key) AS existing FROM p
      LEFT JOIN (SELECT DISTINCT key FROM objects WHERE bucket = 'scratch-fill') k ON substr(k.key, 1, 2) = p.prefix AND length(k.key) >= 2
      GROUP BY p.prefix)
SELECT prefix, CAST(existing AS BIGINT) AS existing, CAST(4 AS BIGINT) AS quota, CAST(greatest(4 - existing, 0) AS BIGINT) AS to_create
FROM c
"""
