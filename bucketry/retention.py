"""Deleting objects whose retention time, given in their user metadata, has run out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .session import freeze
from .sources.estate import content_size
from .sources.storage import Bucket
from .transfers import delete_from_buckets

RETENTION = "retention"
# About 2,700 years: what is to be kept longer never expires.
MOST_DAYS = 1_000_000


def retention_days(value: Column) -> Column:
    """Days of a retention like ``30d`` or ``7Y`` (years of 365 days); null for any other text, which means forever."""
    value = F.trim(value)
    digits = F.regexp_extract(value, r"\A0*([0-9]*)[dDyY]\z", 1)
    number = F.when(value.rlike(r"\A[0-9]+[dDyY]\z") & (F.length(digits) <= 7), F.concat(F.lit("0"), digits)).cast("bigint")
    days = number * F.when(F.lower(value).endswith("y"), 365).otherwise(1)
    return F.when(days <= MOST_DAYS, days)


def expired_objects(objects_df: DataFrame, moment: dt.datetime) -> DataFrame:
    """``bucket, key, expires_at, size`` of the objects whose retention ends at or before ``moment``.

    ``objects_df`` has ``bucket, key, size, last_modified, metadata``. The name ``retention`` counts in any letter case; if
    an object has several, the longest decides. Objects without one never expire. Repeated rows count once.
    """
    stated = F.filter(F.map_entries("metadata"), lambda entry: F.lower(entry["key"]) == RETENTION)
    days = F.transform(stated, lambda entry: retention_days(entry["value"]))
    longest = F.when(~F.exists(days, lambda one: one.isNull()), F.array_max(days))
    expires = F.timestamp_micros(F.unix_micros("last_modified") + longest * 86_400_000_000)
    expiring = objects_df.select("bucket", "key", expires.alias("expires_at"), "size")
    return expiring.where(F.col("expires_at") <= F.lit(moment)).dropDuplicates(["bucket", "key"])


def expire_objects(spark: SparkSession, objects_df: DataFrame, buckets: dict[str, Bucket], moment: dt.datetime) -> DataFrame:
    """Delete what has expired and return the ledger: ``bucket, key, expires_at, action, status, bytes, error``.

    The list is stored before the first deletion, so a task that runs again deletes nothing else.
    """
    expired = freeze(expired_objects(objects_df, moment), "expired")
    deleted = delete_from_buckets(expired.select("bucket", "key"), buckets)
    return expired.join(deleted, ["bucket", "key"]).select(
        "bucket", "key", "expires_at", "action", "status", F.when(F.col("status") == "done", F.col("size")).alias("bytes"), "error"
    )


def with_sizes(objects_df: DataFrame) -> DataFrame:
    """The object table with the length of the content in its place."""
    return objects_df.select("bucket", "key", content_size().alias("size"), "last_modified", "metadata")
