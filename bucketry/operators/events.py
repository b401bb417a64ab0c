"""Batch analyses of change notifications: replication lag and late deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import estate
from .inventory import first_deliveries, sequencer_order

LATE_AFTER_S = 2 * 3600


def seconds_between(start: str, end: str) -> F.Column:
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(1e6)


def replication_lag(events_df: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair and origin key: when its latest write happened, when the replica next received
    the key, and the lag in seconds (null when not copied).
    """
    created = first_deliveries(events_df).where(F.col("event_type").startswith("ObjectCreated:"))
    origin = (
        created.join(pairs, F.col("bucket") == F.col("origin"))
        .groupBy("origin", "dest", "key")
        .agg(F.max_by("event_time", sequencer_order()).alias("origin_time"))
    )
    copies = created.join(pairs.select("dest"), F.col("bucket") == F.col("dest")).select(
        "dest", "key", F.col("event_time").alias("copy_time")
    )
    joined = origin.join(copies, ["dest", "key"], "left")
    return (
        joined.groupBy("origin", "dest", "key", "origin_time")
        .agg(F.min(F.when(F.col("copy_time") >= F.col("origin_time"), F.col("copy_time"))).alias("copied_time"))
        .select("origin", "dest", "key", "origin_time", "copied_time", seconds_between("origin_time", "copied_time").alias("lag_s"))
    )


def replication_lag_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    pairs = estate.replica_pairs(estate.stores(spark, data_dir))
    return replication_lag(estate.object_events(spark, data_dir), pairs)


def late_events(events_df: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """First deliveries that arrived more than ``late_after_s`` seconds after their change."""
    return (
        first_deliveries(events_df)
        .withColumn("delay_s", seconds_between("event_time", "received_at"))
        .where(F.col("delay_s") > late_after_s)
        .select("event_id", "bucket", "key", "event_time", "received_at", "delay_s")
    )


_FIRST = """(SELECT * FROM object_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, sequencer) = 1)"""

REPLICATION_LAG_SQL = f"""
WITH e AS {_FIRST},
p AS (SELECT * FROM (VALUES ('landing-raw', 'landing-raw-replica'), ('media-assets', 'media-assets-dr'),
 ('analytics-exports', 'analytics-exports-eu'), ('logs-archive', 'logs-archive-cold'),
 ('azr-documents', 'azr-documents-mirror'), ('grid-research', 'grid-research-copy')) t(origin, dest)),
o AS (SELECT p.origin, p.dest, e.key, e.event_time AS origin_time FROM e JOIN p ON e.bucket = p.origin
      WHERE starts_with(e.event_type, 'ObjectCreated:')
      QUALIFY row_number() OVER (PARTITION BY p.origin, p.dest, e.key ORDER BY e.sequencer DESC) = 1)
SELECT origin, dest, key, origin_time, copied_time, (epoch_us(copied_time) - epoch_us(origin_time)) / 1e6 AS lag_s
FROM (SELECT o.origin, o.dest, o.key, o.origin_time,
  (SELECT min(d.event_time) FROM e d WHERE d.bucket = o.dest AND d.key = o.key
     AND starts_with(d.event_type, 'ObjectCreated:') AND d.event_time >= o.origin_time) AS copied_time
  FROM o)
"""

LATE_EVENTS_SQL = f"""
SELECT event_id, bucket, key, event_time, received_at, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay_s
FROM {_FIRST} WHERE epoch_us(received_at) - epoch_us(event_time) > CAST(7200000000 AS BIGINT)
"""
