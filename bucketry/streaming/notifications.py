"""Structured Streaming jobs over bucket change notifications.

Notifications arrive at least once, best effort and out of order: about 3% are redelivered and
some arrive days late. The jobs here read them as a stream (files landing in a folder, or any
streaming source with the ``object_events`` columns) and keep their state in checkpoints, so a
restart continues where the last committed micro-batch ended.

* :func:`start_event_dedupe` keeps the first delivery of each event (with a late side output).
* :func:`hourly_arrivals` counts writes, deletions and bytes per bucket and event-time hour,
  emitting each window once the watermark says it can no longer change.
* :func:`start_live_inventory` keeps, per key, the change with the greatest sequencer.

Per-batch outputs are written to ``<table>/batch=<id>`` folders. A batch replayed after a
failure skips the work if its folder was committed, and otherwise replaces its own partial
output, so nothing is duplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from ..operators.events import LATE_AFTER_S, seconds_between
from ..operators.inventory import first_deliveries, latest_change_per_key
from ..session import scratch_path


def notification_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over notification Parquet files at ``path`` (a folder or one file)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream_path(data_dir: str, name: str) -> str:
    """A glob matching exactly one table file; file streams take a folder or a pattern, not a file."""
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_batches(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """All per-batch outputs of a table (optionally only batches before ``before``), with a ``batch`` column.

    The batch number is a partition column, so ``before`` prunes whole folders.
    """
    try:
        rows = spark.read.option("basePath", table).parquet(f"{table}/batch=*")
    except AnalysisException:
        return spark.createDataFrame([], schema + ", batch bigint")
    rows = rows.withColumn("batch", F.col("batch").cast("bigint"))
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    return rows


def batch_committed(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Whether ``<table>/batch=<id>`` was written completely (its commit marker exists)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{table}/batch={batch_id}/_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{table}/batch={batch_id}")


EVENT_COLUMNS = "event_id bigint, bucket string, key string, event_type string, event_time timestamp, received_at timestamp, size bigint, etag string, sequencer string"
LATE_COLUMNS = "event_id bigint, bucket string, key string, event_time timestamp, received_at timestamp, delay_s double"


def start_event_dedupe(
    stream: DataFrame, events_table: str, checkpoint: str, late_table: str | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep one row per event_id: the delivery received first (ties: least sequencer).

    Each micro-batch picks its earliest delivery per event and drops events that an earlier batch
    emitted, whatever dates they carry; only the ids of the emitted table are read back. With
    ``late_table``, first deliveries that arrived more than two hours late are also written there.
    """
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_committed(spark, events_table, batch_id) and (
            late_table is None or batch_committed(spark, late_table, batch_id)
        ):
            return
        earlier = read_batches(spark, events_table, EVENT_COLUMNS, before=batch_id)
        new = first_deliveries(batch).join(earlier.select("event_id"), "event_id", "left_anti")
        new = new.persist()
        _write_batch(new.repartition("event_id"), events_table, batch_id)
        if late_table:
            late = new.withColumn("delay_s", seconds_between("event_time", "received_at")).where(
                F.col("delay_s") > LATE_AFTER_S
            )
            _write_batch(late.select("event_id", "bucket", "key", "event_time", "received_at", "delay_s"), late_table, batch_id)
        new.unpersist()

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_events_table(spark: SparkSession, events_table: str) -> DataFrame:
    cols = [c.split()[0] for c in EVENT_COLUMNS.split(", ")]
    return read_batches(spark, events_table, EVENT_COLUMNS).select(*cols)


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return query


def event_dedupe_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "event-dedupe")
    stream = notification_stream(spark, table_stream_path(data_dir, "object_events"))
    _run(start_event_dedupe(stream, f"{base}/events", f"{base}/checkpoint", f"{base}/late"))
    return read_events_table(spark, f"{base}/events")


def _count_arrivals(spark: SparkSession, data_dir: str, base: str) -> StreamingQuery:
    """Below ``base``: first deliveries, late ones beside them, and hourly counts of those in time."""
    stream = notification_stream(spark, table_stream_path(data_dir, "object_events"))
    _run(start_event_dedupe(stream, f"{base}/events", f"{base}/dedupe-checkpoint", f"{base}/late"))
    return _run(start_hourly_arrivals(spark, f"{base}/events", f"{base}/windows", f"{base}/windows-checkpoint"))


def late_events_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The notifications that came too late for the hourly counts, which the same run writes."""
    base = scratch_path(spark, "late-events")
    _count_arrivals(spark, data_dir, base)
    return read_batches(spark, f"{base}/late", LATE_COLUMNS).select(*[c.split()[0] for c in LATE_COLUMNS.split(", ")])


def first_delivery_stream(spark: SparkSession, events_table: str) -> DataFrame:
    """Stream the first deliveries written by :func:`start_event_dedupe`, batch by batch."""
    from pyspark.sql.types import _parse_datatype_string

    schema = _parse_datatype_string(EVENT_COLUMNS)
    return spark.readStream.schema(schema).parquet(f"{events_table}/batch=*/")


def hourly_arrivals(first_deliveries_df: DataFrame, late_after_s: int = LATE_AFTER_S) -> DataFrame:
    """Writes, deletions and written bytes per bucket and event-time hour, from first deliveries.

    Input is one row per event (the earliest delivery), so redeliveries never count twice;
    deliveries more than ``late_after_s`` after their change are dropped. On a stream of first
    deliveries in received order, a watermark of ``late_after_s`` on event time bounds the window
    state and append mode emits each window once it can no longer change: any later on-time
    notification has an event time at or after the watermark, so none is lost to it.
    """
    on_time = first_deliveries_df.where(seconds_between("event_time", "received_at") <= late_after_s)
    if first_deliveries_df.isStreaming:
        on_time = on_time.withWatermark("event_time", f"{late_after_s} seconds")
    created = F.col("event_type").startswith("ObjectCreated:")
    return (
        on_time.groupBy("bucket", F.window("event_time", "1 hour").alias("w"))
        .agg(
            F.count_if(created).alias("created"),
            F.count_if(F.col("event_type").startswith("ObjectRemoved:")).alias("removed"),
            F.sum(F.when(created, F.coalesce(F.col("size"), F.lit(0))).otherwise(F.lit(0))).alias("bytes"),
        )
        .select(
            "bucket",
            F.col("w.start").alias("window_start"),
            F.col("created").cast("bigint"),
            F.col("removed").cast("bigint"),
            F.col("bytes").cast("bigint"),
        )
    )


def start_hourly_arrivals(spark: SparkSession, events_table: str, windows_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each final hourly window to a Parquet table, fed by the first-delivery table."""
    writer = (
        hourly_arrivals(first_delivery_stream(spark, events_table))
        .writeStream.format("parquet")
        .outputMode("append")
        .option("path", windows_table)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def arrivals_per_window_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dedupe the notifications as a stream, count final hourly windows as a second stream, then
    close the windows still open.

    The input table is bounded, so once both streams have consumed it every window still held
    in state is final; those are computed by the same function from the same first deliveries,
    for windows ending after the final watermark only, and added to what the stream emitted.
    """
    base = scratch_path(spark, "arrivals")
    query = _count_arrivals(spark, data_dir, base)
    watermark = None
    for progress in query.recentProgress:
        wm = (progress.get("eventTime") or {}).get("watermark")
        if wm:
            watermark = wm
    counts_schema = hourly_arrivals(read_events_table(spark, f"{base}/events")).schema
    emitted = spark.read.schema(counts_schema).parquet(f"{base}/windows")
    tail = hourly_arrivals(read_events_table(spark, f"{base}/events"))
    if watermark:
        boundary = dt.datetime.fromisoformat(watermark.replace("Z", "+00:00"))
        end = F.col("window_start") + F.expr("INTERVAL 1 HOUR")
        tail = tail.where(end > F.lit(boundary))
        emitted = emitted.where(end <= F.lit(boundary))
    return emitted.unionByName(tail)


LIVE_COLUMNS = "bucket string, key string, present boolean, size bigint, etag string, last_modified timestamp"


def key_state(stream: DataFrame) -> DataFrame:
    """Per (bucket, key) the change with the greatest sequencer, kept in the state store.

    Redelivered notifications carry the same sequencer and change nothing, and a late
    notification with a smaller sequencer never overrides a newer change.
    """
    return latest_change_per_key(stream)


def start_live_inventory(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert the live table: each micro-batch appends the keys whose winning change moved."""

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_committed(batch.sparkSession, table, batch_id):
            return
        _write_batch(batch.select(*[c.split()[0] for c in LIVE_COLUMNS.split(", ")]), table, batch_id)

    writer = key_state(stream).writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_live_inventory(spark: SparkSession, table: str) -> DataFrame:
    """Present objects: per key the row of the latest batch, if that change created it."""
    rows = read_batches(spark, table, LIVE_COLUMNS)
    latest = rows.groupBy("bucket", "key").agg(F.max_by(F.struct(*[c.split()[0] for c in LIVE_COLUMNS.split(", ")[2:]]), "batch").alias("r"))
    return latest.where(F.col("r.present")).select("bucket", "key", "r.size", "r.etag", "r.last_modified")


def live_inventory_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    base = scratch_path(spark, "live-inventory")
    stream = notification_stream(spark, table_stream_path(data_dir, "object_events"))
    _run(start_live_inventory(stream, f"{base}/live", f"{base}/checkpoint"))
    return read_live_inventory(spark, f"{base}/live")


_FIRST = "(SELECT * FROM object_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, sequencer) = 1)"

EVENT_DEDUPE_SQL = f"SELECT event_id, bucket, key, event_type, event_time, received_at, size, etag, sequencer FROM {_FIRST}"

ARRIVALS_PER_WINDOW_SQL = f"""
SELECT bucket, time_bucket(INTERVAL 1 HOUR, event_time) AS window_start,
  CAST(count(*) FILTER (WHERE starts_with(event_type, 'ObjectCreated:')) AS BIGINT) AS created,
  CAST(count(*) FILTER (WHERE starts_with(event_type, 'ObjectRemoved:')) AS BIGINT) AS removed,
  CAST(coalesce(sum(coalesce(size, 0)) FILTER (WHERE starts_with(event_type, 'ObjectCreated:')), 0) AS BIGINT) AS bytes
FROM {_FIRST} WHERE epoch_us(received_at) - epoch_us(event_time) <= CAST(7200000000 AS BIGINT)
GROUP BY 1, 2
"""

LIVE_INVENTORY_SQL = """
SELECT bucket, key, size, etag, event_time AS last_modified FROM (
  SELECT * FROM object_events QUALIFY row_number() OVER (PARTITION BY bucket, key ORDER BY sequencer DESC) = 1)
WHERE starts_with(event_type, 'ObjectCreated:')
"""
