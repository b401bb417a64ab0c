"""Inventory reports: clean redelivered rows, diff reports, track growth, reconcile against the
store, fold in later change notifications, and write restartable inventory tables.

Report rows are merged per (snapshot_date, bucket, key) with ``max`` over each optional field,
which ignores nulls -- the "greatest non-null value" rule -- and aggregates map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import freeze, scratch_path
from ..sources import estate

REPORT_KEY = ["snapshot_date", "bucket", "key"]
LATEST_REPORT = dt.date(2026, 12, 1)
PREVIOUS_REPORT = dt.date(2026, 11, 1)


def dedupe_inventory(inventory_df: DataFrame) -> DataFrame:
    """One row per object per report; each field is the greatest non-null among redelivered rows."""
    return inventory_df.groupBy(*REPORT_KEY).agg(
        F.max("size").alias("size"),
        F.max("last_modified").alias("last_modified"),
        F.max("etag").alias("etag"),
        F.max("storage_class").alias("storage_class"),
    )


def report(inventory_df: DataFrame, snapshot_date: dt.date) -> DataFrame:
    """One report, deduplicated. The date filter is pushed into the Parquet scan."""
    return dedupe_inventory(inventory_df.where(F.col("snapshot_date") == F.lit(snapshot_date)))


def newest_report(reports: DataFrame, bucket: str) -> DataFrame:
    """``key, size`` of the latest report of one bucket, repeated rows once; a listing for jobs.

    ``reports`` has ``taken_at, bucket, key, size``, with one ``taken_at`` per report.
    """
    own = reports.where(F.col("bucket") == F.lit(bucket))
    latest = own.agg(F.max("taken_at").alias("taken_at"))
    return own.join(F.broadcast(latest), "taken_at").groupBy("key").agg(F.max("size").alias("size"))


def write_partitioned(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Write ``df`` partitioned by one column, replacing only the partitions it contains.

    Dynamic partition overwrite stages each partition and puts it in place at commit. A stop in the
    middle of a commit can leave a partition missing until the rerun, never doubled. Returns the
    stored table.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition_by).parquet(path)
    return spark.read.parquet(path).select(*df.columns)


def dedupe_inventory_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = dedupe_inventory(estate.inventory(spark, data_dir))
    return write_partitioned(cleaned, scratch_path(spark, "inventory-clean"), "snapshot_date")


def inventory_snapshot_diff(inventory_df: DataFrame, old: dt.date, new: dt.date) -> DataFrame:
    """Keys added, removed or rewritten (last_modified changed) between two reports."""
    o = report(inventory_df, old).select(
        "bucket", "key", F.col("size").alias("old_size"), F.col("last_modified").alias("old_modified")
    )
    n = report(inventory_df, new).select(
        "bucket", "key", F.col("size").alias("new_size"), F.col("last_modified").alias("new_modified")
    )
    joined = o.withColumn("in_old", F.lit(True)).join(n.withColumn("in_new", F.lit(True)), ["bucket", "key"], "full")
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(F.col("old_modified") != F.col("new_modified"), F.lit("rewritten"))
    )
    return joined.select("bucket", "key", change.alias("change"), "old_size", "new_size").where(
        F.col("change").isNotNull()
    )


def inventory_snapshot_diff_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_snapshot_diff(estate.inventory(spark, data_dir), PREVIOUS_REPORT, LATEST_REPORT)


def storage_growth(inventory_df: DataFrame) -> DataFrame:
    """Objects and known bytes per bucket and report, with the change since the bucket's previous report."""
    per_report = (
        dedupe_inventory(inventory_df)
        .groupBy("bucket", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("objects"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"))
    )
    previous = Window.partitionBy("bucket").orderBy("snapshot_date")
    return per_report.select(
        "bucket",
        "snapshot_date",
        F.col("objects").cast("bigint"),
        F.col("bytes").cast("bigint"),
        (F.col("objects") - F.lag("objects").over(previous)).cast("bigint").alias("objects_delta"),
        (F.col("bytes") - F.lag("bytes").over(previous)).cast("bigint").alias("bytes_delta"),
    )


def storage_growth_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage_growth(estate.inventory(spark, data_dir))


def storage_by_class(inventory_df: DataFrame, snapshot_date: dt.date = LATEST_REPORT) -> DataFrame:
    """Objects, known bytes and objects of unknown size per bucket and storage class in one report."""
    return (
        report(inventory_df, snapshot_date)
        .groupBy("bucket", "storage_class")
        .agg(
            F.count(F.lit(1)).alias("objects"),
            F.coalesce(F.sum("size"), F.lit(0)).cast("bigint").alias("bytes"),
            F.count_if(F.col("size").isNull()).alias("unknown_size"),
        )
    )


def storage_by_class_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return storage_by_class(estate.inventory(spark, data_dir))


def inventory_vs_objects(inventory_df: DataFrame, objects_df: DataFrame, snapshot_date: dt.date = LATEST_REPORT) -> DataFrame:
    """Where one report and the store disagree: not_in_inventory, not_in_store or size_differs."""
    inv = report(inventory_df, snapshot_date).select(
        "bucket", "key", F.col("size").alias("inventory_size"), F.lit(True).alias("reported")
    )
    store = objects_df.select(
        "bucket", "key", estate.content_size().alias("store_size"), F.lit(True).alias("stored")
    ).dropDuplicates(["bucket", "key"])
    joined = inv.join(store, ["bucket", "key"], "full")
    issue = (
        F.when(F.col("reported").isNull(), F.lit("not_in_inventory"))
        .when(F.col("stored").isNull(), F.lit("not_in_store"))
        .when(
            F.col("inventory_size").isNotNull() & (F.col("inventory_size") != F.col("store_size")),
            F.lit("size_differs"),
        )
    )
    return joined.select("bucket", "key", issue.alias("issue"), "inventory_size", "store_size").where(
        F.col("issue").isNotNull()
    )


def inventory_vs_objects_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return inventory_vs_objects(estate.inventory(spark, data_dir), estate.objects(spark, data_dir))


def sequencer_order(col: str = "sequencer") -> Column:
    """Sortable form of a notification sequencer: hex of any length, compared as a number."""
    digits = F.regexp_replace(F.upper(F.col(col)), "^0+", "")
    return F.struct(F.length(digits), digits)


def first_deliveries(events_df: DataFrame) -> DataFrame:
    """One row per event_id: the delivery received first (ties: the least sequencer)."""
    pick = F.min_by(F.struct(*events_df.columns), F.struct("received_at", sequencer_order()))
    return events_df.groupBy("event_id").agg(pick.alias("e")).select("e.*")


def latest_change_per_key(events_df: DataFrame) -> DataFrame:
    """Per (bucket, key), the change with the greatest sequencer: ``bucket, key, present, size, etag, last_modified``.

    Of several deliveries of that change the one received first counts.
    """
    win = F.max_by(
        F.struct(
            F.col("event_type").startswith("ObjectCreated:").alias("present"),
            "size",
            "etag",
            F.col("event_time").alias("last_modified"),
        ),
        F.struct(sequencer_order(), -F.unix_micros("received_at")),
    )
    return events_df.groupBy("bucket", "key").agg(win.alias("w")).select("bucket", "key", "w.*")


def merge_inventory_events(base: DataFrame, events_df: DataFrame, since: dt.datetime) -> DataFrame:
    """Upsert changes after ``since`` into a deduplicated report.

    Keys with later notifications take their latest change (created: new size, etag and time;
    removed: dropped); all other keys keep the report row. Lost notifications are not guessed at.
    """
    later = first_deliveries(events_df.where(F.col("event_time") > F.lit(since)))
    changes = latest_change_per_key(later)
    kept = base.select("bucket", "key", "size", "etag", "last_modified").join(
        changes.select("bucket", "key"), ["bucket", "key"], "left_anti"
    )
    upserts = changes.where(F.col("present")).select("bucket", "key", "size", "etag", "last_modified")
    return kept.unionByName(upserts)


def upsert_inventory(table: str, events_df: DataFrame, since: dt.datetime) -> DataFrame:
    """Upsert notifications after ``since`` into the stored inventory table at ``table``.

    The table is partitioned by bucket. Only buckets with changes are read, merged and
    rewritten; the merged rows are frozen first, so the rewrite never reads the files it
    replaces, and dynamic partition overwrite swaps each changed bucket's partition whole.
    Applying the same notifications again leaves the table unchanged.
    """
    spark = events_df.sparkSession
    later = first_deliveries(events_df.where(F.col("event_time") > F.lit(since)))
    changes = freeze(latest_change_per_key(later))
    changed = changes.select("bucket").distinct()
    current = spark.read.parquet(table).join(changed, "bucket", "left_semi")
    kept = current.select("bucket", "key", "size", "etag", "last_modified").join(
        changes.select("bucket", "key"), ["bucket", "key"], "left_anti"
    )
    upserts = changes.where(F.col("present")).select("bucket", "key", "size", "etag", "last_modified")
    merged = freeze(kept.unionByName(upserts))
    # A bucket whose every object was removed has no rows left; give it an empty partition.
    emptied = changed.join(merged.select("bucket").distinct(), "bucket", "left_anti").collect()
    write_partitioned(merged, table, "bucket")
    for row in emptied:
        spark.createDataFrame([], merged.schema).write.mode("overwrite").parquet(
            f"{table}/bucket={row.bucket}"
        )
    return spark.read.parquet(table).select("bucket", "key", "size", "etag", "last_modified")


def merge_inventory_events_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 2026-11-01 report as the inventory table, then upsert later notifications into it."""
    table = scratch_path(spark, "inventory-live")
    base = report(estate.inventory(spark, data_dir), PREVIOUS_REPORT).select("bucket", "key", "size", "etag", "last_modified")
    write_partitioned(base, table, "bucket")
    since = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    return upsert_inventory(table, estate.object_events(spark, data_dir), since)


def approx_distinct_keys(inventory_df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per bucket over all reports (mergeable sketches)."""
    return inventory_df.groupBy("bucket").agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("approx_keys")
    )


def approx_distinct_keys_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_keys(estate.inventory(spark, data_dir))


def inventory_snapshot(objects_df: DataFrame) -> DataFrame:
    """Every object with its size, last write time and lower-case hex MD5 as etag."""
    return objects_df.select(
        "bucket",
        "key",
        estate.content_size().alias("size"),
        "last_modified",
        F.md5("content").alias("etag"),
    ).dropDuplicates(["bucket", "key"])


def write_inventory_snapshot(objects_df: DataFrame, path: str) -> DataFrame:
    """Write the snapshot partitioned by bucket; a rerun swaps whole bucket partitions atomically."""
    return write_partitioned(inventory_snapshot(objects_df), path, "bucket")


def write_inventory_snapshot_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_inventory_snapshot(estate.objects(spark, data_dir), scratch_path(spark, "inventory-snapshot"))


_DEDUPE = """SELECT snapshot_date, bucket, key, max(size) AS size, max(last_modified) AS last_modified,
  max(etag) AS etag, max(storage_class) AS storage_class FROM inventory GROUP BY snapshot_date, bucket, key"""

DEDUPE_INVENTORY_SQL = _DEDUPE

INVENTORY_SNAPSHOT_DIFF_SQL = f"""
WITH d AS ({_DEDUPE}),
o AS (SELECT * FROM d WHERE snapshot_date = DATE '2026-11-01'),
n AS (SELECT * FROM d WHERE snapshot_date = DATE '2026-12-01')
SELECT coalesce(o.bucket, n.bucket) AS bucket, coalesce(o.key, n.key) AS key,
  CASE WHEN o.key IS NULL THEN 'added' WHEN n.key IS NULL THEN 'removed' ELSE 'rewritten' END AS change,
  o.size AS old_size, n.size AS new_size
FROM o FULL JOIN n ON o.bucket = n.bucket AND o.key = n.key
WHERE o.key IS NULL OR n.key IS NULL OR o.last_modified <> n.last_modified
"""

STORAGE_GROWTH_SQL = f"""
WITH d AS ({_DEDUPE}),
r AS (SELECT bucket, snapshot_date, count(*) AS objects, coalesce(sum(size), 0) AS bytes FROM d GROUP BY 1, 2)
SELECT bucket, snapshot_date, CAST(objects AS BIGINT) AS objects, CAST(bytes AS BIGINT) AS bytes,
  CAST(objects - lag(objects) OVER w AS BIGINT) AS objects_delta, CAST(bytes - lag(bytes) OVER w AS BIGINT) AS bytes_delta
FROM r WINDOW w AS (PARTITION BY bucket ORDER BY snapshot_date)
"""

STORAGE_BY_CLASS_SQL = f"""
WITH d AS ({_DEDUPE})
SELECT bucket, storage_class, CAST(count(*) AS BIGINT) AS objects, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
  CAST(count(*) FILTER (WHERE size IS NULL) AS BIGINT) AS unknown_size
FROM d WHERE snapshot_date = DATE '2026-12-01' GROUP BY bucket, storage_class
"""

INVENTORY_VS_OBJECTS_SQL = f"""
WITH i AS (SELECT bucket, key, size FROM ({_DEDUPE}) WHERE snapshot_date = DATE '2026-12-01'),
s AS (SELECT DISTINCT bucket, key, CAST(octet_length(content) AS BIGINT) AS size FROM objects)
SELECT coalesce(i.bucket, s.bucket) AS bucket, coalesce(i.key, s.key) AS key,
  CASE WHEN i.key IS NULL THEN 'not_in_inventory' WHEN s.key IS NULL THEN 'not_in_store' ELSE 'size_differs' END AS issue,
  i.size AS inventory_size, s.size AS store_size
FROM i FULL JOIN s ON i.bucket = s.bucket AND i.key = s.key
WHERE i.key IS NULL OR s.key IS NULL OR (i.size IS NOT NULL AND i.size <> s.size)
"""

MERGE_INVENTORY_EVENTS_SQL = f"""
WITH base AS (SELECT bucket, key, size, etag, last_modified FROM ({_DEDUPE}) WHERE snapshot_date = DATE '2026-11-01'),
e AS (SELECT * FROM object_events WHERE event_time > TIMESTAMPTZ '2026-11-01 00:00:00+00'
      QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, sequencer) = 1),
last AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY sequencer DESC) = 1)
SELECT b.* FROM base b WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.bucket = b.bucket AND l.key = b.key)
UNION ALL
SELECT bucket, key, size, etag, event_time AS last_modified FROM last WHERE starts_with(event_type, 'ObjectCreated:')
"""

WRITE_INVENTORY_SNAPSHOT_SQL = """
SELECT DISTINCT bucket, key, CAST(octet_length(content) AS BIGINT) AS size, last_modified, md5(content) AS etag
FROM objects
"""
