"""Bucket jobs: sync, move, list, empty and fill.

Each job is planned with DataFrame operations over frozen listings and applied on the executors:

1. List each bucket once and freeze the listing (written once to the checkpoint folder), so
   later steps and a retried action see the same keys.
2. Plan with joins and aggregates (anti-join for missing keys, grouped counts for fill quotas).
3. Repartition the work by key and apply it in ``mapInArrow`` tasks, which return ledger rows.
4. Freeze the ledger, so no side effect is repeated by a later action.
5. Report counts in a one-row DataFrame. If any ledger row failed, raise :class:`JobFailed`
   carrying the report and ledger, after skipping any remaining steps.

Identity is the key: a destination object with the same key is never refreshed, even when its
bytes differ. Keys outside the prefix style are invisible to every job.
"""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .functions.keyspace import DEFAULT_STYLE, filter_by_prefix, key_prefix, resolve_style
from .functions.payload import check_size
from .operators.compare import missing_objects
from .operators.fill import fill_plan, generate_keys
from .plans.dry_run import planned
from .plans.resume import rows_of_runs
from .session import freeze
from .sources.storage import Bucket, copy_objects, delete_objects, list_objects, write_payloads

REPORT_SCHEMA = (
    "job string, origin_objects bigint, dest_objects bigint, missing_objects bigint, written bigint, "
    "deleted bigint, failed bigint, runtime_s double, objects_per_s bigint"
)


class JobFailed(RuntimeError):
    """A job stopped because some action failed. ``report`` and ``ledger`` say what was done."""

    def __init__(self, message: str, report: DataFrame, ledger: DataFrame):
        super().__init__(message)
        self.report = report
        self.ledger = ledger


def _report(spark: SparkSession, job: str, started: float, **counts) -> DataFrame:
    runtime = time.monotonic() - started
    done = counts.get("written") if job in ("sync", "move", "fill") else counts.get("deleted")
    rate = int(math.floor(done / runtime)) if done is not None and runtime > 0 else None
    row = (
        job,
        counts.get("origin_objects"),
        counts.get("dest_objects"),
        counts.get("missing_objects"),
        counts.get("written"),
        counts.get("deleted"),
        counts.get("failed"),
        runtime,
        rate,
    )
    return spark.createDataFrame([row], REPORT_SCHEMA)


def _ledger_counts(ledger: DataFrame) -> dict:
    row = ledger.agg(
        F.count_if((F.col("status") == "done") & F.col("action").isin("copy", "put")).alias("written"),
        F.count_if((F.col("status") == "done") & (F.col("action") == "delete")).alias("deleted"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    ).first()
    return {"written": row.written, "deleted": row.deleted, "failed": row.failed}


def _parts(spark: SparkSession, partitions: int | None) -> int:
    if partitions is not None and partitions < 1:
        raise ValueError("partitions must be at least 1")
    return partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))


def _check_pair(origin: Bucket, dest: Bucket) -> None:
    if origin.contains(dest):
        raise ValueError("origin and destination must be different, non-nested locations")


def frozen_listing(spark: SparkSession, bucket: Bucket, style: str | None, partitions: int | None, listing: DataFrame | None) -> DataFrame:
    """A bucket's in-scope keys, taken once. A given listing (e.g. from an inventory) is used instead of a scan."""
    if listing is None:
        return list_objects(spark, bucket, style, partitions, frozen=True)
    return freeze(filter_by_prefix(listing.select("key", "size"), style).dropDuplicates(["key"]))


def plan_sync(
    spark: SparkSession,
    origin: Bucket,
    dest: Bucket,
    style: str | None = DEFAULT_STYLE,
    partitions: int | None = None,
    origin_listing: DataFrame | None = None,
    dest_listing: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Dry run of a sync: report origin, destination and missing counts and list the planned copies."""
    style = resolve_style(style)
    _check_pair(origin, dest)
    started = time.monotonic()
    o = frozen_listing(spark, origin, style, partitions, origin_listing)
    d = frozen_listing(spark, dest, style, partitions, dest_listing)
    missing = missing_objects(o, d)
    ledger = freeze(planned(missing, "copy", True))
    report = _report(
        spark, "sync", started, origin_objects=o.count(), dest_objects=d.count(), missing_objects=ledger.count(),
        written=0, deleted=0, failed=0,
    )
    return report, ledger


def _sync(spark, origin, dest, style, partitions, origin_listing, dest_listing):
    o = frozen_listing(spark, origin, style, partitions, origin_listing)
    d = frozen_listing(spark, dest, style, partitions, dest_listing)
    missing = missing_objects(o, d).select("key")
    copies = freeze(copy_objects(missing, origin, dest, _parts(spark, partitions)))
    return o, d, copies


def sync_bucket(
    spark: SparkSession,
    origin: Bucket,
    dest: Bucket,
    style: str | None = DEFAULT_STYLE,
    dry_run: bool = False,
    partitions: int | None = None,
    origin_listing: DataFrame | None = None,
    dest_listing: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """One-way additive sync: copy every in-scope origin object whose key the destination lacks.

    Destination objects are never overwritten or deleted, so a second run copies nothing.
    Returns ``(report, ledger)``; raises :class:`JobFailed` if any copy failed.
    """
    if dry_run:
        return plan_sync(spark, origin, dest, style, partitions, origin_listing, dest_listing)
    style = resolve_style(style)
    _check_pair(origin, dest)
    started = time.monotonic()
    o, d, copies = _sync(spark, origin, dest, style, partitions, origin_listing, dest_listing)
    counts = _ledger_counts(copies)
    report = _report(
        spark, "sync", started, origin_objects=o.count(), dest_objects=d.count(), missing_objects=copies.count(),
        deleted=0, **{k: counts[k] for k in ("written", "failed")},
    )
    if counts["failed"]:
        raise JobFailed(f"{counts['failed']} copies failed", report, copies)
    return report, copies


def repair_bucket(
    spark: SparkSession, origin: Bucket, dest: Bucket, differences: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Make ``dest`` hold the objects of ``differences`` (``key, reason``) exactly as ``origin`` does.

    Unlike a sync this replaces objects, each whole or not at all; keys that are not listed stay as
    they are. Returns the ledger with the reason of each copy; a failed copy does not stop others.
    """
    _check_pair(origin, dest)
    differences = freeze(differences.select("key", "reason").dropDuplicates(["key"]))
    ledger = freeze(copy_objects(differences, origin, dest, _parts(spark, partitions)))
    return ledger.join(differences, "key").select("key", "reason", "action", "status", "bytes", "error")


def plan_move(
    spark: SparkSession,
    origin: Bucket,
    dest: Bucket,
    style: str | None = DEFAULT_STYLE,
    partitions: int | None = None,
    origin_listing: DataFrame | None = None,
    dest_listing: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Dry run of a move: the copies of a sync plus a deletion of every in-scope origin key. Nothing changes."""
    style = resolve_style(style)
    _check_pair(origin, dest)
    started = time.monotonic()
    o = frozen_listing(spark, origin, style, partitions, origin_listing)
    d = frozen_listing(spark, dest, style, partitions, dest_listing)
    ledger = freeze(planned(missing_objects(o, d), "copy", True).unionByName(planned(o, "delete", False)))
    counts = ledger.groupBy().agg(F.count_if(F.col("action") == "copy").alias("m")).first()
    report = _report(
        spark, "move", started, origin_objects=o.count(), dest_objects=d.count(), missing_objects=counts.m,
        written=0, deleted=0, failed=0,
    )
    return report, ledger


def move_bucket(
    spark: SparkSession,
    origin: Bucket,
    dest: Bucket,
    style: str | None = DEFAULT_STYLE,
    dry_run: bool = False,
    partitions: int | None = None,
    origin_listing: DataFrame | None = None,
    dest_listing: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Sync, then delete every in-scope origin object -- including those the destination already had.

    Identity is the key: an origin object whose key exists at the destination with different
    bytes is deleted without being copied, so the destination keeps its own version.

    Deletion starts only after every copy succeeded, and removes only keys of the origin listing
    taken before copying that a fresh destination listing confirms. Objects that reach the origin
    after that listing, and out-of-scope objects, survive. A dry run changes nothing.
    """
    if dry_run:
        return plan_move(spark, origin, dest, style, partitions, origin_listing, dest_listing)
    style = resolve_style(style)
    _check_pair(origin, dest)
    started = time.monotonic()
    o, d, copies = _sync(spark, origin, dest, style, partitions, origin_listing, dest_listing)
    copied = _ledger_counts(copies)
    if copied["failed"]:
        report = _report(
            spark, "move", started, origin_objects=o.count(), dest_objects=d.count(), missing_objects=copies.count(),
            written=copied["written"], deleted=0, failed=copied["failed"],
        )
        raise JobFailed(f"{copied['failed']} copies failed; nothing was deleted", report, copies)
    confirmed = frozen_listing(spark, dest, style, partitions, None)
    to_delete = o.join(confirmed.select("key"), "key", "left_semi").select("key")
    deletes = freeze(delete_objects(to_delete, origin, _parts(spark, partitions)))
    ledger = copies.unionByName(deletes)
    counts = _ledger_counts(ledger)
    report = _report(
        spark, "move", started, origin_objects=o.count(), dest_objects=d.count(), missing_objects=copies.count(), **counts
    )
    if counts["failed"]:
        raise JobFailed(f"{counts['failed']} deletions failed", report, ledger)
    return report, ledger


def list_bucket(
    spark: SparkSession,
    bucket: Bucket,
    style: str | None = DEFAULT_STYLE,
    summary: bool = False,
    partitions: int | None = None,
) -> DataFrame:
    """The in-scope ``key, size`` rows of a bucket, or with ``summary`` a one-row ``objects`` count.

    Returns a DataFrame; nothing is collected to the driver.
    """
    listing = list_objects(spark, bucket, resolve_style(style), partitions).dropDuplicates(["key"])
    if summary:
        return listing.agg(F.count(F.lit(1)).cast("bigint").alias("objects"))
    return listing


def empty_bucket(
    spark: SparkSession,
    bucket: Bucket,
    style: str | None = DEFAULT_STYLE,
    dry_run: bool = False,
    partitions: int | None = None,
    listing: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Delete every in-scope object and leave the bucket itself. A dry run lists the keys as planned."""
    style = resolve_style(style)
    started = time.monotonic()
    keys = frozen_listing(spark, bucket, style, partitions, listing)
    if dry_run:
        ledger = freeze(planned(keys, "delete", False))
        return _report(spark, "empty", started, origin_objects=keys.count(), written=0, deleted=0, failed=0), ledger
    ledger = freeze(delete_objects(keys, bucket, _parts(spark, partitions)))
    counts = _ledger_counts(ledger)
    report = _report(spark, "empty", started, origin_objects=keys.count(), **counts)
    if counts["failed"]:
        raise JobFailed(f"{counts['failed']} deletions failed", report, ledger)
    return report, ledger


def fill_bucket(
    spark: SparkSession,
    bucket: Bucket,
    size: int,
    count: int,
    style: str = DEFAULT_STYLE,
    seed: str | None = None,
    partitions: int | None = None,
    listing: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Top every shard of ``style`` up to ``ceil(count / shards)`` objects of ``size`` bytes.

    Existing keys count toward the quota whatever their size, and surplus is never trimmed.
    Keys are derived from ``seed`` (the bucket URI by default), so a run that stopped part way is
    finished by simply running again: existing keys are re-counted and skipped, and each object
    is staged and renamed, so it is written whole or not at all. The ledger (``key, prefix,
    action, status, bytes``) and report count objects created, not objects present.
    """
    check_size(size)
    style = resolve_style(style)
    started = time.monotonic()
    keys = frozen_listing(spark, bucket, style, partitions, listing)
    plan = fill_plan(keys, spark, style, count).persist()
    new_keys = generate_keys(plan, keys, seed or bucket.uri)
    written = freeze(write_payloads(new_keys.repartition(_parts(spark, partitions), "key"), bucket, size))
    plan.unpersist()
    ledger = written.select("key", key_prefix("key").alias("prefix"), "action", "status", "bytes")
    counts = _ledger_counts(written)
    report = _report(spark, "fill", started, origin_objects=keys.count(), deleted=0, **{k: counts[k] for k in ("written", "failed")})
    if counts["failed"]:
        raise JobFailed(f"{counts['failed']} puts failed", report, ledger)
    return report, ledger


def resume_syncs(
    spark: SparkSession, runs: DataFrame, plan: DataFrame, buckets: dict[str, Bucket], ledger_path: str | None = None, partitions: int | None = None
) -> DataFrame:
    """Finish stopped syncs: ``runs`` of :func:`bucketry.plans.resume.stopped_syncs` and their ``resume_plan``.

    Each (origin, destination, key) is copied once even when several stopped runs share it; every
    run then gets its own ledger rows. Runs of dry-run requests get 'planned' rows and copy
    nothing. Copies are staged and renamed, so no partial object is ever visible. With
    ``ledger_path`` the new rows are appended to that ledger table.
    """
    runs, plan = freeze(runs), freeze(plan)
    live = runs.where(~F.col("dry_run"))
    asked = live.groupBy("origin", "dest").agg(F.collect_set("style").alias("styles")).collect()  # registered buckets
    copied = None
    for origin, dest, styles in asked:
        _check_pair(buckets[origin], buckets[dest])
        keys = plan.where((F.col("origin") == origin) & (F.col("dest") == dest) & F.arrays_overlap("styles", F.array(*map(F.lit, styles))))
        ledger = freeze(copy_objects(keys, buckets[origin], buckets[dest], _parts(spark, partitions)))
        ledger = ledger.select(F.lit(origin).alias("origin"), F.lit(dest).alias("dest"), "key", "status", "bytes")
        copied = ledger if copied is None else copied.unionByName(ledger)
    columns = ["run_id", "key", F.lit("copy").alias("action"), "status", "bytes"]
    only_planned = plan.select("origin", "dest", "key", "styles", F.lit("planned").alias("status"), F.col("size").alias("bytes"))
    rows = rows_of_runs(runs.where("dry_run"), only_planned).select(*columns)
    if copied is not None:
        copied = freeze(plan.drop("size").join(copied, ["origin", "dest", "key"]))
        rows = rows.unionByName(rows_of_runs(live, copied).select(*columns))
    if ledger_path:
        rows.write.mode("append").parquet(ledger_path)
    return rows


def run_request(spark: SparkSession, request, resolve) -> tuple[DataFrame, DataFrame] | DataFrame:
    """Run one accepted row of :func:`bucketry.operators.requests.validate_requests`.

    ``resolve`` maps a registered bucket name to its :class:`Bucket`. Every check ran before
    this call, on validated columns, so a rejected request never reaches a bucket. A sync with
    ``delete_origin`` is a move; ``summary`` makes a list return only the count.
    """
    if not request["valid"]:
        raise ValueError(f"request {request['request_id']} was rejected: {request['reason']}")
    job, style, parts = request["job"], request["style"], request["partitions"]
    if job == "sync":
        run = move_bucket if request["delete_origin"] else sync_bucket
        return run(spark, resolve(request["origin"]), resolve(request["dest"]), style, bool(request["dry_run"]), parts)
    if job == "list":
        return list_bucket(spark, resolve(request["bucket"]), style, bool(request["summary"]), parts)
    if job == "empty":
        return empty_bucket(spark, resolve(request["bucket"]), style, bool(request["dry_run"]), parts)
    if job == "fill":
        return fill_bucket(spark, resolve(request["bucket"]), int(request["size"]), int(request["count"]), style, None, parts)
    raise ValueError(f"unknown job {job!r}")
