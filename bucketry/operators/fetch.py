"""Fetch stored objects for a set of wanted keys from the objects table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import estate

# Wanted keys of up to this many bytes are broadcast; more use a shuffle join.
BROADCAST_BYTES = 64 << 20


def semi_join_checked(big: DataFrame, wanted: DataFrame, on: list[str], max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """``big`` rows whose ``on`` columns occur in ``wanted``.

    ``wanted`` (strings) is measured first and broadcast only when it is proven small, so the rows of
    ``big`` (which may carry content) stay in their scan tasks; beyond that bound it is a shuffle join.
    """
    keys = wanted.select(*on).distinct()
    size = sum((F.coalesce(F.octet_length(name), F.lit(0)) + F.lit(16) for name in on), F.lit(0).cast("bigint"))
    if (keys.agg(F.sum(size)).first()[0] or 0) <= max_bytes:
        keys = F.broadcast(keys)
    return big.join(keys, on, "left_semi")


def read_objects_from_table(objects_df: DataFrame, wanted: DataFrame) -> DataFrame:
    """``bucket, key, content, metadata`` of each wanted (bucket, key) that is stored; metadata as stored."""
    return semi_join_checked(objects_df, wanted, ["bucket", "key"]).select("bucket", "key", "content", "metadata")


def read_objects_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    log = estate.transfer_log(spark, data_dir)
    wanted = log.where(F.col("action") == "copy").select("bucket", "key")
    return read_objects_from_table(estate.objects(spark, data_dir), wanted)


# Digests of the fetched objects, for comparing without binary or map columns.
READ_OBJECTS_DIGEST_SQL = """
SELECT o.bucket, o.key, md5(o.content) AS content_md5, CAST(octet_length(o.content) AS BIGINT) AS size,
  CAST(cardinality(o.metadata) AS BIGINT) AS entries
FROM objects o WHERE EXISTS (SELECT 1 FROM transfer_log l WHERE l.action = 'copy' AND l.bucket = o.bucket AND l.key = o.key)
"""
