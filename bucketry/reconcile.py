"""Two-way sync: reconcile both sides of a replica pair after writes went to either."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.keyspace import DEFAULT_STYLE, filter_by_prefix
from .session import freeze
from .sources.storage import Bucket
from .transfers import delete_from_buckets, transfer_objects

NOT_DELETED = "nothing was deleted, because a copy failed"
_NEVER = -(1 << 63)


def newest_changes(objects_df: DataFrame, events_df: DataFrame, pairs: DataFrame, style: str | None = DEFAULT_STYLE) -> DataFrame:
    """``origin, replica, key, target, action, bytes``: what makes both sides of each pair hold the same objects.

    ``objects_df`` has ``bucket, key, size, digest, last_modified``, ``events_df`` change notifications, ``pairs`` the columns
    ``origin, replica``. A side that holds a key changed it when it was last modified, one that lacks it at the
    last removal that was notified, if any. The later change wins; when both are equally old, holding beats
    lacking and then the origin wins. Equal content is left alone, whatever its metadata.
    """
    sides = F.broadcast(  # registered buckets
        pairs.select("*", F.col("origin").alias("bucket"), F.lit(True).alias("first")).unionByName(
            pairs.select("*", F.col("replica").alias("bucket"), F.lit(False).alias("first"))
        )
    )
    held = filter_by_prefix(objects_df, style).select(
        "bucket", "key", F.struct(F.unix_micros("last_modified").alias("at"), "size", "digest").alias("object"), F.lit(None).cast("bigint").alias("removed")
    )
    gone = filter_by_prefix(events_df.where(F.col("event_type").startswith("ObjectRemoved:")), style).select(
        "bucket", "key", F.lit(None).cast(held.schema["object"].dataType).alias("object"), F.unix_micros("event_time").alias("removed")
    )
    of = lambda side, column: F.max(F.when(F.col("first") == side, F.col(column)))
    state = held.unionByName(gone).join(sides, "bucket").groupBy("origin", "replica", "key").agg(
        of(True, "object").alias("here"), of(True, "removed").alias("here_removed"),
        of(False, "object").alias("there"), of(False, "removed").alias("there_removed"),
    )
    rank = lambda side: F.struct(F.coalesce(f"{side}.at", f"{side}_removed", F.lit(_NEVER)).alias("at"), F.col(side).isNotNull().alias("held"))
    origin_wins = rank("here") >= rank("there")
    winner = F.when(origin_wins, F.col("here")).otherwise(F.col("there"))
    differ = ~F.col("here.digest").eqNullSafe(F.col("there.digest"))
    return state.where(differ).select(
        "origin", "replica", "key", F.when(origin_wins, F.col("replica")).otherwise(F.col("origin")).alias("target"),
        F.when(winner.isNotNull(), "copy").otherwise("delete").alias("action"), winner["size"].alias("bytes"),
    )


def sync_both_ways(spark: SparkSession, changes: DataFrame, buckets: dict[str, Bucket]) -> DataFrame:
    """Apply the changes of :func:`newest_changes` and return the ledger, with ``status`` and ``error`` of each.

    The changes are stored before the first one is made. Objects are replaced whole or not at all, with
    the winner's metadata. If any copy fails, no object is deleted.
    """
    changes = freeze(changes, "changes")
    source = F.when(F.col("target") == F.col("origin"), F.col("replica")).otherwise(F.col("origin"))
    copies = changes.where("action = 'copy'").select(source.alias("origin"), F.col("target").alias("dest"), "key", F.col("bytes").alias("size"))
    made = transfer_objects(copies, buckets, buckets).select(F.col("dest").alias("target"), "key", "status", "error")
    deletions = changes.where("action = 'delete'").select(F.col("target").alias("bucket"), "key")
    if made.where("status <> 'done'").isEmpty():
        removed = delete_from_buckets(deletions, buckets)
    else:
        removed = deletions.withColumns({"status": F.lit("failed"), "error": F.lit(NOT_DELETED)})
    done = made.unionByName(removed.select(F.col("bucket").alias("target"), "key", "status", "error"))
    return changes.join(done, ["target", "key"]).select(*changes.columns, "status", "error")
