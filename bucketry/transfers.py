"""Copies between many buckets in one job, shared out by bytes.

A plan has one row per copy: ``origin, dest, key, size``, where ``origin`` and ``dest`` name buckets. Objects above
``part_bytes`` are cut into parts that different tasks carry, and appear when the last one is stored. So no
row of work is larger than a part, and a few huge objects do not decide how long the job takes.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.keyspace import DEFAULT_STYLE, resolve_style
from .session import freeze
from .sources.storage import LOCAL, MISSING_SOURCE, Bucket, copy_one, describe, list_objects, open_store, same_service

PART_BYTES = 64 << 20
BYTES_PER_TASK = 1 << 30

LEDGER = ["origin", "dest", "key", "action", "status", "bytes", "parts", "md5", "etag", "error"]
_NAMES = [("origin", pa.string()), ("dest", pa.string()), ("key", pa.string())]
_STARTED = pa.schema([*_NAMES, ("size", pa.int64()), ("upload", pa.string()), ("error", pa.string())])
_PIECE = pa.schema([*_NAMES, ("upload", pa.string()), ("number", pa.int64()), ("bytes", pa.int64()), ("digest", pa.binary()), ("tag", pa.string()), ("error", pa.string())])
_FINISHED = pa.schema([*_NAMES, ("bytes", pa.int64()), ("digests", pa.list_(pa.binary())), ("error", pa.string())])
_TYPES = {pa.string(): "string", pa.int64(): "bigint", pa.binary(): "binary", pa.list_(pa.binary()): "array<binary>"}


class _Stores:
    """The handles of one task, opened when they are first needed."""

    def __init__(self, buckets: dict[str, Bucket]):
        self.buckets, self.open = buckets, {}

    def __getitem__(self, name: str):
        if name not in self.open:
            self.open[name] = open_store(self.buckets[name])
        return self.open[name]


def _apply(rows: DataFrame, origins: dict[str, Bucket], dests: dict[str, Bucket], work, schema: pa.Schema) -> DataFrame:
    """One result per row: ``work(row, source store, target store)``; an exception becomes the result's ``error``."""

    def run(batches):
        sources, targets = _Stores(origins), _Stores(dests)
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                result = {name: row.get(name) for name in schema.names} | {"error": None}
                try:
                    result |= work(row, sources[row["origin"]], targets[row["dest"]])
                except FileNotFoundError:
                    result["error"] = MISSING_SOURCE
                except Exception as exc:
                    result["error"] = describe(exc)
                done.append(result)
            yield pa.RecordBatch.from_pylist(done, schema=schema)

    return rows.mapInArrow(run, ", ".join(f"{field.name} {_TYPES[field.type]}" for field in schema))


def _held_already(row: dict, source, target) -> bool:
    """Whether the destination holds the same size and metadata, as after a task that was run again."""
    try:
        return target.head(row["key"]) == source.head(row["key"])
    except OSError:
        return False


def _start(row, source, target):
    size, metadata = source.head(row["key"])
    return {"size": size, "upload": target.start(row["key"], metadata, size)}


def _carry(origins: dict[str, Bucket], dests: dict[str, Bucket], part_bytes: int, replace: bool):
    def carry(row, source, target):
        seen = hashlib.md5()
        if row["upload"]:
            offset = row["number"] * part_bytes
            size, _, chunks = source.get(row["key"], offset, min(part_bytes, row["size"] - offset))
            data = b"".join(chunks)
            if len(data) != min(part_bytes, row["size"] - offset):
                raise OSError(f"{len(data)} bytes were read of part {row['number']}")
            tag = target.put_part(row["key"], row["upload"], row["number"], offset, [data])
            return {"bytes": len(data), "digest": hashlib.md5(data).digest(), "tag": tag}
        within = replace and same_service(origins[row["origin"]], dests[row["dest"]])
        try:
            size = copy_one(source, target, row["key"], within, replace, seen.update)
        except FileExistsError:
            if not _held_already(row, source, target):
                raise
            size = 0
            for chunk in source.get(row["key"])[2]:
                seen.update(chunk)
                size += len(chunk)
        return {"bytes": size, "digest": None if within else seen.digest()}

    return carry


def _finish(replace: bool):
    def finish(row, source, target):
        pieces = sorted(row["pieces"], key=lambda piece: piece["number"])
        errors = [piece["error"] for piece in pieces if piece["error"]]
        if errors:
            target.abandon(row["key"], row["upload"])
            return {"error": errors[0]}
        try:
            target.finish(row["key"], row["upload"], [piece["tag"] for piece in pieces], replace)
        except Exception:
            if not _held_already(row, source, target):
                target.abandon(row["key"], row["upload"])
                raise
        return {"bytes": sum(piece["bytes"] for piece in pieces), "digests": [piece["digest"] for piece in pieces]}

    return finish


def takes_parts(origin: Bucket, dest: Bucket) -> bool:
    """Whether several tasks can write one object of ``dest``; a service's own copies need no tasks."""
    return not same_service(origin, dest) and (dest.kind in LOCAL or dest.kind == "s3" and dest.service() is not None)


def transfer_objects(
    plan: DataFrame,
    origins: dict[str, Bucket],
    dests: dict[str, Bucket],
    part_bytes: int = PART_BYTES,
    replace: bool = True,
    partitions: int | None = None,
) -> DataFrame:
    """Make all copies of a plan and return the ledger, stored: one row per copy.

    ``etag`` is the MD5 of the parts' MD5 digests, a hyphen and their number, also for a single part; ``md5`` is
    that of the content if it had one part. Both are null for copies that a service makes by itself.
    Without ``replace`` an object that the destination holds is left alone and reported as failed. A failed
    copy leaves neither an object nor parts, and does not stop others.
    """
    spark = plan.sparkSession
    plan = freeze(plan.select("origin", "dest", "key", "size"), "transfer-plan")
    pairs = [(r.origin, r.dest) for r in plan.select("origin", "dest").distinct().collect()]  # pairs of registered buckets
    for origin, dest in pairs:
        if origins[origin].contains(dests[dest]):
            raise ValueError(f"{origin} and {dest} are the same or nested locations")
    divisible = [f"{o}\n{d}" for o, d in pairs if takes_parts(origins[o], dests[d])]
    large = (F.coalesce("size", F.lit(0)) > part_bytes) & F.concat_ws("\n", "origin", "dest").isin(divisible)
    total = plan.agg(F.sum("size")).first()[0] or 0
    tasks = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // BYTES_PER_TASK)

    started = freeze(_apply(plan.where(large).repartition(tasks, "dest", "key"), origins, dests, _start, _STARTED), "transfer-started")
    last = F.greatest(F.lit(0), F.ceil(F.col("size") / part_bytes) - 1).cast("bigint")
    parts = started.where("error is null").withColumn("number", F.explode(F.sequence(F.lit(0).cast("bigint"), last)))
    whole = plan.where(~large)
    pieces = parts.drop("error").unionByName(whole, allowMissingColumns=True)
    carried = freeze(
        _apply(pieces.repartition(tasks, "dest", "key", "number"), origins, dests, _carry(origins, dests, part_bytes, replace), _PIECE),
        "transfer-pieces",
    )
    # A service allows at most a few thousand parts an object.
    gathered = carried.where("upload is not null").groupBy("origin", "dest", "key", "upload").agg(
        F.collect_list(F.struct("number", "bytes", "digest", "tag", "error")).alias("pieces")
    )
    finished = _apply(gathered, origins, dests, _finish(replace), _FINISHED)
    single = carried.where("upload is null").select(
        "origin", "dest", "key", "bytes", F.when(F.col("digest").isNotNull(), F.array("digest")).alias("digests"), "error"
    )
    refused = started.where("error is not null").select("origin", "dest", "key", "error")
    ledger = finished.unionByName(single).unionByName(refused, allowMissingColumns=True)
    joined = F.aggregate("digests", F.lit(b""), lambda all, one: F.concat(all, one))
    count = F.size("digests").cast("bigint")
    return freeze(
        ledger.select(
            "origin", "dest", "key", F.lit("copy").alias("action"),
            F.when(F.col("error").isNull(), "done").otherwise("failed").alias("status"),
            F.when(F.col("error").isNull(), F.col("bytes")).alias("bytes"),
            F.when(F.col("digests").isNotNull(), count).alias("parts"),
            F.when(count == 1, F.lower(F.hex(F.col("digests")[0]))).alias("md5"),
            F.when(F.col("digests").isNotNull(), F.concat_ws("-", F.md5(joined), count)).alias("etag"),
            "error",
        ),
        "transfer-ledger",
    )


_DELETED = pa.schema([*_NAMES, ("error", pa.string())])


def delete_from_buckets(keys: DataFrame, buckets: dict[str, Bucket], partitions: int | None = None) -> DataFrame:
    """Delete ``bucket, key`` rows from many buckets in one job; the stored ledger has ``bucket, key, action, status, error``.

    A key that is already gone counts as deleted. A failure does not stop others.
    """
    rows = keys.select(F.col("bucket").alias("origin"), F.col("bucket").alias("dest"), "key")
    spread = rows.repartition(partitions or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions")), "dest", "key")

    def delete(row, _, target):
        target.delete(row["key"])
        return {}

    status = F.when(F.col("error").isNull(), "done").otherwise("failed")
    deleted = _apply(spread, buckets, buckets, delete, _DELETED)
    return freeze(deleted.select(F.col("dest").alias("bucket"), "key", F.lit("delete").alias("action"), status.alias("status"), "error"), "deletions")


_WRITTEN = pa.schema([*_NAMES, ("bytes", pa.int64()), ("error", pa.string())])


def write_to_buckets(objects: DataFrame, buckets: dict[str, Bucket], partitions: int | None = None) -> DataFrame:
    """Store ``bucket, key, content, metadata`` rows in many buckets in one job; the stored ledger has ``bucket, key, action, status, bytes, error``.

    Existing objects are replaced. The table is read once, however many buckets there are, and its rows are
    spread by key, so that its files do not decide how many tasks write. A failure does not stop others.
    """
    rows = objects.select(F.col("bucket").alias("origin"), F.col("bucket").alias("dest"), "key", "content", "metadata")
    spread = rows.repartition(partitions or int(objects.sparkSession.conf.get("spark.sql.shuffle.partitions")), "dest", "key")

    def put(row, _, target):
        return {"bytes": target.put(row["key"], [row["content"] or b""], dict(row["metadata"] or []))}

    status = F.when(F.col("error").isNull(), "done").otherwise("failed")
    written = _apply(spread, buckets, buckets, put, _WRITTEN)
    return freeze(written.select(F.col("dest").alias("bucket"), "key", F.lit("put").alias("action"), status.alias("status"), "bytes", "error"), "puts")


def list_buckets(spark: SparkSession, buckets: dict[str, Bucket], style: str | None = DEFAULT_STYLE) -> DataFrame:
    """``bucket, key, size`` of all objects in scope, stored."""
    listed = [list_objects(spark, bucket, style).select(F.lit(name).alias("bucket"), "key", "size") for name, bucket in buckets.items()]
    every = listed[0]
    for more in listed[1:]:
        every = every.unionByName(more)
    return freeze(every.dropDuplicates(["bucket", "key"]), "listing")


def sync_pairs(
    spark: SparkSession,
    pairs: list[tuple[str, str]],
    origins: dict[str, Bucket],
    dests: dict[str, Bucket],
    style: str | None = DEFAULT_STYLE,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Copy to every destination the objects in scope of its origin whose keys it lacks; return the ledger.

    ``origins`` and ``dests`` may use the same names for buckets at different endpoints. Nothing is
    replaced or deleted, and a second run copies nothing.
    """
    style = resolve_style(style)
    for origin, dest in pairs:
        if origins[origin].contains(dests[dest]):
            raise ValueError(f"{origin} and {dest} are the same or nested locations")
    pair = F.broadcast(spark.createDataFrame(pairs, "origin string, dest string"))  # registered buckets
    here = list_buckets(spark, {o: origins[o] for o, _ in pairs}, style).withColumnRenamed("bucket", "origin")
    there = list_buckets(spark, {d: dests[d] for _, d in pairs}, style).select(F.col("bucket").alias("dest"), "key")
    return transfer_objects(here.join(pair, "origin").join(there, ["dest", "key"], "left_anti"), origins, dests, part_bytes, replace=False)


def lost_objects(inventory: DataFrame, listing: DataFrame) -> DataFrame:
    """``bucket, key, etag``: what any inventory report lists and ``listing`` (``bucket, key``) lacks.

    ``etag`` is the one in the newest report of the key, null if that has none.
    """
    newest = inventory.groupBy("bucket", "key").agg(F.max(F.struct("snapshot_date", "etag")).alias("newest"))
    return newest.join(listing, ["bucket", "key"], "left_anti").select("bucket", "key", "newest.etag")


def restore_from_replicas(spark: SparkSession, pairs: list[tuple[str, str]], buckets: dict[str, Bucket], inventory: DataFrame) -> DataFrame:
    """Bring back what origin buckets have lost since their inventory reports, from their replicas.

    ``pairs`` are of an origin and its replica. Returns a row per lost key: ``origin, replica, key, action, status,
    bytes, error, verified``. ``verified`` says whether the bytes are those last reported, null if that is not
    known. Keys that the replica lacks too fail. No existing object is replaced, and a second run
    returns only the failed rows. Objects are read in one piece, because reports state the MD5 of the whole.
    """
    held = list_buckets(spark, {name: buckets[name] for pair in pairs for name in pair}, None)
    pair = F.broadcast(spark.createDataFrame(pairs, "bucket string, replica string"))  # registered buckets
    lost = freeze(lost_objects(inventory.join(pair, "bucket", "left_semi"), held.select("bucket", "key")).join(pair, "bucket"), "lost")
    sizes = held.select(F.col("bucket").alias("replica"), "key", "size")
    plan = lost.join(sizes, ["replica", "key"]).select(F.col("replica").alias("origin"), F.col("bucket").alias("dest"), "key", "size")
    copied = transfer_objects(plan, buckets, buckets, part_bytes=1 << 62, replace=False).select(
        F.col("dest").alias("bucket"), "key", "status", "bytes", "md5", "error"
    )
    return lost.join(copied, ["bucket", "key"], "left").select(
        F.col("bucket").alias("origin"), "replica", "key", F.lit("copy").alias("action"),
        F.coalesce("status", F.lit("failed")).alias("status"), "bytes",
        F.when(F.col("status").isNull(), F.lit(MISSING_SOURCE)).otherwise(F.col("error")).alias("error"),
        (F.col("md5") == F.lower("etag")).alias("verified"),
    )
