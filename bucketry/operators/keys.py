"""Key hygiene: keys that collide on case-insensitive or normalizing targets, and keys a
filesystem-backed bucket must refuse.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..sources import estate
from .scope import distinct_keys


def _collisions(keys: DataFrame, form: str) -> DataFrame:
    """Rows whose ``form`` value is shared by at least two distinct keys of the same bucket.

    Collision groups are small by nature; the window partitions by (bucket, form), which spreads
    a hot bucket over many tasks.
    """
    per_form = Window.partitionBy("bucket", form)
    return keys.withColumn("keys", F.count(F.lit(1)).over(per_form)).where(F.col("keys") > 1)


def case_collisions(objects_df: DataFrame) -> DataFrame:
    """Keys of one bucket that differ only in letter case (full Unicode lower-case mapping)."""
    keys = distinct_keys(objects_df).withColumn("folded", F.lower("key"))
    return _collisions(keys, "folded").select("bucket", "key", "folded", F.col("keys").cast("bigint"))


def case_collisions_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_collisions(estate.objects(spark, data_dir))


@F.pandas_udf(StringType())
def nfc(keys: pd.Series) -> pd.Series:
    """Unicode NFC form of each string (Arrow-batched)."""
    return keys.map(lambda k: None if k is None else unicodedata.normalize("NFC", k))


def normalization_collisions(objects_df: DataFrame) -> DataFrame:
    """Keys of one bucket that are different bytes but the same text after NFC normalization.

    Pure-ASCII keys are already in NFC, and any collision group holds at least one non-ASCII key,
    so only non-ASCII keys go through Python; the rest keep their key as their form.
    """
    keys = distinct_keys(objects_df)
    non_ascii = F.col("key").rlike("[^\\x00-\\x7F]")
    normalized = keys.where(non_ascii).withColumn("nfc_key", nfc("key"))
    plain = keys.where(~non_ascii).withColumn("nfc_key", F.col("key"))
    both = normalized.unionByName(plain)
    return _collisions(both, "nfc_key").select("bucket", "key", "nfc_key", F.col("keys").cast("bigint"))


def normalization_collisions_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalization_collisions(estate.objects(spark, data_dir))


def parent_directories(key: str = "key"):
    """Every proper prefix of the key that ends just before a '/', e.g. 'a/b/c' -> ['a', 'a/b']."""
    segments = F.split(F.col(key), "/", -1)
    n = F.size(segments)
    return F.when(
        n > 1,
        F.transform(F.sequence(F.lit(1), n - 1), lambda i: F.array_join(F.slice(segments, 1, i), "/")),
    ).otherwise(F.array().cast("array<string>"))


def filesystem_key_check(objects_df: DataFrame) -> DataFrame:
    """Keys a filesystem-backed bucket must refuse, with the first failing rule.

    'file_dir_clash' means another key of the bucket uses this key as a directory. It is found
    by an equi-join of the keys with the set of parent directories of all keys, never by
    comparing pairs of keys.
    """
    keys = distinct_keys(objects_df)
    dirs = (
        keys.select("bucket", F.explode(parent_directories()).alias("key"))
        .distinct()
        .withColumn("is_dir", F.lit(True))
    )
    flagged = keys.join(dirs, ["bucket", "key"], "left")
    k = F.col("key")
    reason = (
        F.when(k.startswith("/"), F.lit("absolute"))
        .when(k.contains("//") | (k.endswith("/") & (F.length(k) > 1)), F.lit("empty_segment"))
        .when(k.rlike(r"(^|/)\.\.?(/|\z)"), F.lit("dot_segment"))
        .when(F.col("is_dir").isNotNull(), F.lit("file_dir_clash"))
    )
    return flagged.select("bucket", "key", reason.alias("reason")).where(F.col("reason").isNotNull())


def filesystem_key_check_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return filesystem_key_check(estate.objects(spark, data_dir))


CASE_COLLISIONS_SQL = """
WITH k AS (SELECT DISTINCT bucket, key FROM objects),
f AS (SELECT bucket, key, lower(key) AS folded FROM k)
SELECT bucket, key, folded, CAST(count(*) OVER (PARTITION BY bucket, folded) AS BIGINT) AS keys
FROM f QUALIFY count(*) OVER (PARTITION BY bucket, folded) > 1
"""

NORMALIZATION_COLLISIONS_SQL = """
WITH k AS (SELECT DISTINCT bucket, key FROM objects),
f AS (SELECT bucket, key, nfc_normalize(key) AS nfc_key FROM k)
SELECT bucket, key, nfc_key, CAST(count(*) OVER (PARTITION BY bucket, nfc_key) AS BIGINT) AS keys
FROM f QUALIFY count(*) OVER (PARTITION BY bucket, nfc_key) > 1
"""

FILESYSTEM_KEY_CHECK_SQL = """
WITH k AS (SELECT DISTINCT bucket, key FROM objects)
SELECT bucket, key, reason FROM (
  SELECT bucket, key,
    CASE WHEN starts_with(key, '/') THEN 'absolute'
         WHEN list_contains(list_slice(string_split(key, '/'), 2, len(string_split(key, '/'))), '') THEN 'empty_segment'
         WHEN list_contains(string_split(key, '/'), '.') OR list_contains(string_split(key, '/'), '..') THEN 'dot_segment'
         WHEN EXISTS (SELECT 1 FROM k k2 WHERE k2.bucket = k.bucket AND starts_with(k2.key, k.key || '/')) THEN 'file_dir_clash'
    END AS reason
  FROM k) WHERE reason IS NOT NULL
"""
