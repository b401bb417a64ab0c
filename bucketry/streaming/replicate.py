"""Continuous replication driven by change notifications.

The origin's notifications are reduced, per key, to the deciding change (greatest sequencer) in
the streaming state store. Each micro-batch copies the in-scope keys whose deciding change is a
write and which the replica does not hold -- neither in the listing taken when the job started
nor among keys copied by earlier batches -- and appends its ledger rows to
``<ledger>/batch=<id>``. Deletions are not propagated and held keys are never overwritten.
A batch replayed after a failure does nothing if its ledger folder was committed, and otherwise
redoes its copies (staged and renamed, so never partial) and replaces its own ledger folder, so a
restart from the checkpoint never records a copy twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.keyspace import DEFAULT_STYLE, filter_by_prefix, resolve_style
from ..operators.inventory import latest_change_per_key
from ..sources.storage import LEDGER_SCHEMA, Bucket, copy_objects
from .notifications import batch_committed, read_batches


def start_continuous_sync(
    notifications: DataFrame,
    origin_name: str,
    origin: Bucket,
    dest: Bucket,
    replica_listing: DataFrame,
    ledger_table: str,
    checkpoint: str,
    style: str | None = DEFAULT_STYLE,
    partitions: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the replication stream. ``replica_listing`` (``key``) should be frozen by the caller."""
    if origin.contains(dest):
        raise ValueError("origin and destination must be different, non-nested locations")
    style = resolve_style(style)
    spark = notifications.sparkSession
    decisions = latest_change_per_key(notifications.where(F.col("bucket") == origin_name))

    def process(batch: DataFrame, batch_id: int) -> None:
        if batch_committed(spark, ledger_table, batch_id):
            return
        # What decides each key now, so that the result can leave out keys removed since their copy.
        batch.select("key", "present").write.mode("overwrite").parquet(f"{ledger_table}-decisions/batch={batch_id}")
        wanted = filter_by_prefix(batch.where(F.col("present")).select("key"), style)
        copied_before = read_batches(spark, ledger_table, LEDGER_SCHEMA, before=batch_id).where(
            F.col("status") == "done"
        )
        todo = wanted.join(replica_listing.select("key"), "key", "left_anti").join(
            copied_before.select("key"), "key", "left_anti"
        )
        ledger = copy_objects(todo, origin, dest, partitions)
        ledger.write.mode("overwrite").parquet(f"{ledger_table}/batch={batch_id}")

    writer = decisions.writeStream.outputMode("update").foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_sync_ledger(spark, ledger_table: str) -> DataFrame:
    """The latest attempt of each key, without keys whose deciding change is by now a removal.

    The stored ledger itself keeps every attempt.
    """
    cols = [c.split()[0] for c in LEDGER_SCHEMA.split(", ")]
    attempts = read_batches(spark, ledger_table, LEDGER_SCHEMA)
    latest = attempts.groupBy("key").agg(F.max_by(F.struct(*cols), "batch").alias("attempt"))
    decisions = read_batches(spark, f"{ledger_table}-decisions", "key string, present boolean")
    removed = decisions.groupBy("key").agg(F.max_by("present", "batch").alias("present")).where("not present")
    return latest.join(removed, "key", "left_anti").select("attempt.*")
