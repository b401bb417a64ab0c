from pyspark.sql import functions as F

from bucketry.operators import fetch
from tests.oracle import assert_matches_sql


def _digests(df):
    return df.select(
        "bucket", "key", F.md5("content").alias("content_md5"), F.octet_length("content").cast("bigint").alias("size"),
        F.coalesce(F.size("metadata"), F.lit(0)).cast("bigint").alias("entries"),
    )


def test_read_objects_matches_digests(spark, sf001):
    df = fetch.read_objects_for_estate(spark, sf001)
    sql = fetch.READ_OBJECTS_DIGEST_SQL.replace(
        "CAST(cardinality(o.metadata) AS BIGINT)", "CAST(coalesce(cardinality(o.metadata), 0) AS BIGINT)"
    )
    assert_matches_sql(_digests(df), sql, sf001)


def test_null_metadata_stays_null(spark, sf001):
    df = fetch.read_objects_for_estate(spark, sf001)
    objects = spark.read.parquet(f"{sf001}/objects.parquet")
    nulls = objects.where(F.col("metadata").isNull()).select("bucket", "key")
    assert df.join(nulls, ["bucket", "key"]).where(F.col("metadata").isNotNull()).count() == 0


def test_checked_semi_join_uses_both_strategies(spark, sf001):
    objects = spark.read.parquet(f"{sf001}/objects.parquet")
    wanted = spark.read.parquet(f"{sf001}/transfer_log.parquet").select("bucket", "key")
    small = fetch.semi_join_checked(objects, wanted, ["bucket", "key"])
    large = fetch.semi_join_checked(objects, wanted, ["bucket", "key"], max_bytes=0)
    plan_small = small._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan_small or "BroadcastExchange" in plan_small
    assert sorted(r.key for r in small.select("key").collect()) == sorted(r.key for r in large.select("key").collect())
