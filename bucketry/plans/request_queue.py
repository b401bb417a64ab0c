"""Preview a queue of job requests: what each would write and delete if all ran in order.

A job treats all keys alike that share their first two characters and are held by the same buckets, so
the queue is replayed over counts of such keys, not over keys. Prefixes do not influence each other: they
are dealt to tasks, each of which replays the whole queue for its own prefixes and keeps only their
counts in memory, while requests stream by in order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keyspace import PREFIX_LENGTH, STYLE_ALPHABETS, filter_by_prefix, key_prefix, prefix_table
from ..operators.requests import validate_requests
from ..sources import estate

_REQUEST = ["request_id", "job", "origin", "dest", "bucket", "style", "count", "dry_run", "delete_origin"]
_EFFECT = pa.schema([("request_id", pa.int64()), ("job", pa.string()), ("in_scope", pa.int64()), ("written", pa.int64()), ("deleted", pa.int64())])
_EFFECT_SCHEMA = "request_id bigint, job string, in_scope bigint, written bigint, deleted bigint"


class KeyCounts:
    """How many keys there are of each prefix and set of buckets, changed by one job after another."""

    def __init__(self, kinds: list[dict]):
        """Start from rows of ``prefix``, ``buckets`` and ``keys``."""
        self.prefixes: dict[str, int] = {}
        self.place = np.array([self.prefixes.setdefault(k["prefix"], len(self.prefixes)) for k in kinds], np.int64)
        self.count = np.array([k["keys"] for k in kinds], np.int64)
        names = {bucket for k in kinds for bucket in k["buckets"]}
        self.held = {bucket: np.array([bucket in k["buckets"] for k in kinds], bool) for bucket in names}
        self.merged = max(1000, len(kinds))
        self.scopes: dict[str, np.ndarray] = {}

    def add(self, places: np.ndarray, counts: np.ndarray, bucket: str) -> None:
        """More keys, which no other bucket holds."""
        self.place, self.count = np.append(self.place, places), np.append(self.count, counts)
        for name, held in self.held.items():
            self.held[name] = np.append(held, np.full(len(places), name == bucket))
        if len(self.place) > 2 * self.merged:
            self._merge()

    def _held(self, bucket: str) -> np.ndarray:
        return self.held.setdefault(bucket, np.zeros(len(self.place), bool))

    def _merge(self) -> None:
        kinds = np.stack([self.place, *self.held.values()], axis=1)
        kinds, kind = np.unique(kinds, axis=0, return_inverse=True)
        count = np.zeros(len(kinds), np.int64)
        np.add.at(count, kind.ravel(), self.count)
        self.place, self.count = kinds[:, 0], count
        self.held = {bucket: kinds[:, k + 1].astype(bool) for k, bucket in enumerate(self.held)}
        self.merged = max(1000, len(kinds))

    def covered(self, style: str) -> np.ndarray:
        """Whether the style covers each prefix."""
        if style not in self.scopes:
            self.scopes[style] = np.array([set(p) <= set(STYLE_ALPHABETS[style]) for p in self.prefixes], bool)
        return self.scopes[style]

    def run(self, request: dict) -> tuple[int, int, int]:
        """Keys in scope before a job, written and deleted by it; a dry run changes nothing."""
        job, source = request["job"], request["origin"] if request["job"] == "sync" else request["bucket"]
        covered = self.covered(request["style"])
        scope = covered[self.place] & self._held(source)
        in_scope = int(self.count[scope].sum())
        live = not request["dry_run"]
        if job == "list":
            return in_scope, 0, 0
        if job == "empty":
            if live:
                self.held[source][scope] = False
            return in_scope, 0, in_scope
        if job == "sync":
            dest = self._held(request["dest"])
            written = int(self.count[scope & ~dest].sum())
            if live:
                dest[scope] = True
                if request["delete_origin"]:
                    self.held[source][scope] = False
            return in_scope, written, in_scope if request["delete_origin"] else 0
        shards = len(STYLE_ALPHABETS[request["style"]]) ** PREFIX_LENGTH
        existing = np.zeros(len(self.prefixes), np.int64)
        np.add.at(existing, self.place[scope], self.count[scope])
        new = np.where(covered, np.maximum(-(-request["count"] // shards) - existing, 0), 0)
        if live and new.any():
            self.add(np.flatnonzero(new), new[new > 0], source)
        return in_scope, int(new.sum()), 0


def _replay(batches):
    """Rows of one group after another: first counts of keys, then all requests in order.

    A group without prefixes gets no counts, and its requests affect nothing.
    """
    group, kinds, counts = None, [], None
    for batch in batches:
        effects = []
        for row in batch.to_pylist():
            if row["group"] != group:
                group, counts = row["group"], None
            if row["prefix"] is not None:
                kinds.append(row)
                continue
            if kinds:
                kinds, counts = [], KeyCounts(kinds)
            if counts:
                effects.append((row["request_id"], row["job"], *counts.run(row)))
        if effects:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*effects), _EFFECT)], schema=_EFFECT)


def preview_queue(requests: DataFrame, stores_df: DataFrame, objects_df: DataFrame, groups: int | None = None) -> DataFrame:
    """``request_id, job, in_scope, written, deleted`` for every valid request, run by ``submitted_at``, then ``request_id``.

    ``in_scope`` counts the keys that the job's style covers in its bucket (of a sync: the origin) when its turn comes. The
    first job sees ``objects_df``, each later one what the jobs before it left; keys that a fill would
    create count for later jobs. Dry runs are previewed too but leave nothing behind. No bucket is touched.
    """
    spark = requests.sparkSession
    groups = groups or int(spark.conf.get("spark.sql.shuffle.partitions"))
    kinds = (
        filter_by_prefix(objects_df.select("bucket", "key"), "all")
        .groupBy("key")
        .agg(F.array_sort(F.collect_set("bucket")).alias("buckets"))  # at most the registered buckets
        .groupBy(key_prefix("key").alias("prefix"), "buckets")
        .agg(F.count(F.lit(1)).alias("keys"))
    )
    # A fill creates keys under prefixes that no key has yet.
    unused = prefix_table(spark, "all").select("prefix", F.array().cast("array<string>").alias("buckets"), F.lit(0).cast("bigint").alias("keys"))
    kinds = kinds.unionByName(unused).withColumn("group", F.pmod(F.xxhash64("prefix"), F.lit(groups)))
    valid = validate_requests(requests, stores_df).where("valid").select(*_REQUEST)
    queue = valid.join(requests.select("request_id", "submitted_at"), "request_id").withColumn(
        "group", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(groups - 1).cast("bigint")))
    )
    effects = (
        kinds.unionByName(queue, allowMissingColumns=True)
        .repartition(groups, "group")
        .sortWithinPartitions("group", F.col("prefix").isNull(), "submitted_at", "request_id")
        .mapInArrow(_replay, _EFFECT_SCHEMA)
    )
    return effects.groupBy("request_id", "job").agg(*[F.sum(c).alias(c) for c in ("in_scope", "written", "deleted")])


def preview_queue_for_estate(spark: SparkSession, data_dir: str) -> DataFrame:
    return preview_queue(estate.job_requests(spark, data_dir), estate.stores(spark, data_dir), estate.objects(spark, data_dir))
