"""The estate tables: bucket registry, object contents, inventory reports, notifications,
job requests and run ledgers, stored as Parquet tables in one folder.

Readers return lazy DataFrames, so filters on ``bucket`` or ``snapshot_date`` and column
selections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("stores", "objects", "inventory", "object_events", "job_requests", "transfer_log")

# Suffixes that name a replica after its origin bucket.
REPLICA_SUFFIXES = ("-replica", "-dr", "-eu", "-cold", "-mirror", "-copy")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stores")


def objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "objects")


def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory")


def object_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "object_events")


def job_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_requests")


def transfer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "transfer_log")


def bucket_objects(objects_df: DataFrame, bucket: str) -> DataFrame:
    """The rows of one bucket. The equality filter is pushed into the Parquet scan."""
    return objects_df.where(F.col("bucket") == F.lit(bucket))


def content_size(col: str | Column = "content") -> Column:
    """Byte length of a binary column as bigint (0 for empty content)."""
    col = F.col(col) if isinstance(col, str) else col
    return F.octet_length(col).cast("bigint")


def bucket_listing(objects_df: DataFrame, bucket: str) -> DataFrame:
    """``key, size`` of one bucket, one row per key.

    Rows equal in (bucket, key) are copies of one object, so a key is kept once; the dedupe
    shuffles keys and sizes only, never content.
    """
    return (
        bucket_objects(objects_df, bucket)
        .select("key", content_size().alias("size"))
        .dropDuplicates(["key"])
    )


def replica_pairs(stores_df: DataFrame) -> DataFrame:
    """``origin, dest`` for every registered bucket whose replica, named by suffix, is registered too.

    Bucket names are unique in the registry, so each pair occurs once.
    """
    suffixes = F.array(*[F.lit(s) for s in REPLICA_SUFFIXES])
    origins = stores_df.select(F.col("bucket").alias("origin"), F.explode(suffixes).alias("suffix"))
    dests = stores_df.select(F.col("bucket").alias("dest"))
    return (
        origins.join(dests, F.concat(F.col("origin"), F.col("suffix")) == F.col("dest"))
        .select("origin", "dest")
    )
