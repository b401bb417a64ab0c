"""Storage used over time, in byte-days as providers bill it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import estate
from .inventory import sequencer_order

DAY_US = 86_400_000_000
FIRST_DAY, END_DAY = dt.date(2026, 9, 1), dt.date(2026, 12, 1)


def _micros(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * DAY_US


def months_between(first: dt.date, end: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Start and end of every calendar month from ``first`` up to ``end``; the outer ones may be cut."""
    months = []
    while first < end:
        following = (first.replace(day=1) + dt.timedelta(days=32)).replace(day=1)
        months.append((first, min(following, end)))
        first = following
    return months


def storage_usage(inventory_df: DataFrame, events_df: DataFrame, first: dt.date, end: dt.date) -> DataFrame:
    """``bucket, month, byte_days``: bytes held times the days they were held, in each month from ``first`` to ``end``.

    The report of ``first`` says what every key held at its midnight (UTC). Later changes apply in the order in which
    they happened, however late or often they were notified: a write replaces what the key held, a removal ends
    it. Unknown sizes count as 0. Every bucket of the report or the changes has a row for each month.
    Sums are exact until the division by the length of a day.
    """
    held = (
        inventory_df.where(F.col("snapshot_date") == F.lit(first))
        .groupBy("bucket", "key")
        .agg(F.max("size").alias("size"))
        .select("bucket", "key", F.lit(_micros(first)).alias("at"), F.lit(None).cast("string").alias("sequencer"), F.lit(None).cast("bigint").alias("event_id"), "size")
    )
    at = F.unix_micros("event_time")
    written = F.when(F.col("event_type").startswith("ObjectCreated:"), F.col("size"))
    changes = events_df.where((at > _micros(first)) & (at < _micros(end))).select("bucket", "key", at.alias("at"), "sequencer", "event_id", written.alias("size"))
    order = Window.partitionBy("bucket", "key").orderBy("at", sequencer_order(), "event_id", "size")
    spans = held.unionByName(changes).withColumn("until", F.lead("at", 1, _micros(end)).over(order))

    def used(start: dt.date, stop: dt.date):
        overlap = F.least("until", F.lit(_micros(stop))) - F.greatest("at", F.lit(_micros(start)))
        return F.sum(F.coalesce("size", F.lit(0)).cast("decimal(19,0)") * F.greatest(overlap, F.lit(0)).cast("decimal(19,0)"))

    months = months_between(first, end)
    per_bucket = spans.groupBy("bucket").agg(*[used(*month).alias(f"m{k}") for k, month in enumerate(months)])
    rows = F.array(*[F.struct(F.lit(start).alias("month"), (F.col(f"m{k}").cast("double") / DAY_US).alias("byte_days")) for k, (start, _) in enumerate(months)])
    return per_bucket.select("bucket", F.inline(rows))


def storage_usage_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-days of every bucket in September, October and November 2026."""
    return storage_usage(estate.inventory(spark, data_dir), estate.object_events(spark, data_dir), FIRST_DAY, END_DAY)


STORAGE_USAGE_SQL = """
WITH m(month, s, e) AS (VALUES (DATE '2026-09-01', TIMESTAMP '2026-09-01', TIMESTAMP '2026-10-01'),
  (DATE '2026-10-01', TIMESTAMP '2026-10-01', TIMESTAMP '2026-11-01'), (DATE '2026-11-01', TIMESTAMP '2026-11-01', TIMESTAMP '2026-12-01')),
c AS (SELECT bucket, key, epoch_us(TIMESTAMP '2026-09-01') AS t, NULL AS sequencer, NULL AS event_id, max(size) AS size
  FROM inventory WHERE snapshot_date = DATE '2026-09-01' GROUP BY bucket, key
  UNION ALL SELECT bucket, key, epoch_us(event_time), sequencer, event_id, CASE WHEN starts_with(event_type, 'ObjectCreated:') THEN size ELSE 0 END
  FROM (SELECT DISTINCT * EXCLUDE received_at FROM object_events)
  WHERE epoch_us(event_time) > epoch_us(TIMESTAMP '2026-09-01') AND epoch_us(event_time) < epoch_us(TIMESTAMP '2026-12-01')),
h AS (SELECT *, lead(t, 1, epoch_us(TIMESTAMP '2026-12-01')) OVER (PARTITION BY bucket, key
  ORDER BY t, sequencer NULLS FIRST, event_id NULLS FIRST, size NULLS FIRST) AS u FROM c)
SELECT bucket, month, CAST(sum(CAST(coalesce(size, 0) AS HUGEINT) * greatest(0, least(u, epoch_us(e)) - greatest(t, epoch_us(s)))) AS DOUBLE) / 86400000000 AS byte_days
FROM h, m GROUP BY bucket, month
"""
