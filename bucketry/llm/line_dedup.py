"""Reversible line deduplication: sharded cuckoo filters in front of exact reference tables.

The index of a corpus is two tables: ``references``, one row per document and distinct line key,
and ``filters``, one cuckoo filter per shard of the key space. A filter answers "may this line
have been seen before?" from about two bytes a line, so only lines that may repeat are counted
exactly; a false alarm costs a lookup and never changes a result. Every distinct line has a
fingerprint of its own, also where another line has the same one. Cuckoo filters can forget:
removing a document deletes its references and the lines that nobody else holds, so a line that
it owned returns in another document.
"""

from __future__ import annotations

import hashlib
from array import array
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.llm.batches import ddl, shuffle_partitions, texts, to_batches
from bucketry.session import freeze
from bucketry.sources.estate import read_table

MIN_LINE_CHARS = 10
LINES_PER_SHARD = 200_000
_BLANK = " \t\n\x0b\x0c\r"


class CuckooFilter:
    """A set of 16-byte keys kept as 16-bit fingerprints, four to a bucket; supports deletion.

    When a table is full another one is chained behind it, so adding never fails.
    """

    SLOTS, KICKS = 4, 200

    def __init__(self, capacity: int):
        buckets = 1 << max(4, int(capacity / self.SLOTS / 0.9).bit_length())
        self.tables = [array("H", bytes(2 * buckets * self.SLOTS))]

    def _places(self, key: bytes, table: array) -> tuple[int, int, int]:
        mask = len(table) // self.SLOTS - 1
        mark = int.from_bytes(key[:2], "little") or 1
        first = int.from_bytes(key[2:8], "little") & mask
        return mark, first, first ^ (mark * 0x5BD1E995 & mask)

    def _slot(self, table: array, bucket: int, mark: int) -> int:
        at = bucket * self.SLOTS
        for k in range(at, at + self.SLOTS):
            if table[k] == mark:
                return k
        return -1

    def __contains__(self, key: bytes) -> bool:
        for table in self.tables:
            mark, one, two = self._places(key, table)
            if self._slot(table, one, mark) >= 0 or self._slot(table, two, mark) >= 0:
                return True
        return False

    def add(self, key: bytes) -> None:
        table = self.tables[-1]
        mask = len(table) // self.SLOTS - 1
        mark, bucket, other = self._places(key, table)
        for place in (bucket, other):
            if (free := self._slot(table, place, 0)) >= 0:
                table[free] = mark
                return
        for kick in range(self.KICKS):
            at = bucket * self.SLOTS + (mark + kick) % self.SLOTS
            mark, table[at] = table[at], mark
            bucket ^= mark * 0x5BD1E995 & mask
            if (free := self._slot(table, bucket, 0)) >= 0:
                table[free] = mark
                return
        # The last fingerprint displaced has no key any more; it moves, with its bucket, to a wider table.
        self.tables.append(array("H", bytes(2 * len(table))))
        self.tables[-1][bucket * self.SLOTS] = mark

    def discard(self, key: bytes) -> None:
        for table in self.tables:
            mark, one, two = self._places(key, table)
            for bucket in (one, two):
                if (slot := self._slot(table, bucket, mark)) >= 0:
                    table[slot] = 0
                    return

    def to_bytes(self) -> bytes:
        return len(self.tables).to_bytes(4, "little") + b"".join(t.tobytes() for t in self.tables)

    @classmethod
    def from_bytes(cls, data: bytes) -> CuckooFilter:
        made, count = cls.__new__(cls), int.from_bytes(data[:4], "little")
        width = (len(data) - 4) // count
        made.tables = [array("H", data[at : at + width]) for at in range(4, len(data), width)]
        return made


@dataclass(frozen=True)
class LineIndex:
    """``references``: doc_id, key. ``filters``: shard, filter; none for an empty index."""

    references: DataFrame
    filters: DataFrame | None
    shards: int


_REFERENCE = pa.schema([("doc_id", pa.int64()), ("key", pa.binary())])
_SHARD = pa.schema([("shard", pa.int64()), ("key", pa.binary()), ("filter", pa.binary())])
_UPDATED = pa.schema([*_SHARD, ("doubtful", pa.bool_())])
_KEPT = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("n_lines", pa.int64()), ("n_dropped", pa.int64())])


def line_key(line: str) -> bytes | None:
    """A 128-bit digest of the line without surrounding blanks and with A-Z lower-cased; None if it is too short to count."""
    line = line.strip(_BLANK)
    if len(line) < MIN_LINE_CHARS:
        return None
    return hashlib.blake2b(line.encode("utf-8", "replace").lower(), digest_size=16).digest()


def line_references(docs: DataFrame) -> DataFrame:
    """``doc_id, key`` for every distinct line key of every document that has a ``doc_id``."""

    def rows(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                for key in {line_key(line) for line in text.split("\n")} - {None}:
                    yield doc_id, key

    named = docs.where("doc_id is not null").select("doc_id", "text")
    return named.mapInArrow(lambda batches: to_batches(rows(batches), _REFERENCE, 20_000), ddl(_REFERENCE))


def _distinct_keys(shards: int):
    """The keys of one task, each once, or twice if the task holds it for several documents."""

    def rows(batches):
        seen: dict[bytes, bool] = {}
        for batch in batches:
            for key in batch.column("key").to_pylist():
                if (again := seen.get(key)) is not True:
                    yield int.from_bytes(key[8:], "little") % shards, key, None
                    seen[key] = again is False
            if len(seen) > 500_000:
                seen = {}

    return lambda batches: to_batches(rows(batches), _SHARD, 20_000)


def _update_filters(forget: bool, all_new: bool):
    """Stream each shard's filter and then its keys in order; return the keys that may repeat and the new filter.

    With ``all_new`` no key was stored before, so each gets a fingerprint. Otherwise one that the
    filter seems to know gets none yet and is returned as ``doubtful``.
    """

    def rows(batches):
        shard, held, last = None, None, None
        for batch in batches:
            for at, key, stored in zip(*(batch.column(c).to_pylist() for c in ("shard", "key", "filter")), strict=True):
                if at != shard:
                    if held:
                        yield shard, None, held.to_bytes(), False
                    shard, held, last = at, CuckooFilter(LINES_PER_SHARD), None
                if stored is not None:
                    held = CuckooFilter.from_bytes(stored)
                    continue
                if key == last:
                    if not forget:
                        yield shard, key, None, False
                elif forget:
                    held.discard(key)
                elif not all_new and key in held:
                    yield shard, key, None, True
                else:
                    held.add(key)
                last = key
        if held:
            yield shard, None, held.to_bytes(), False

    return lambda batches: to_batches(rows(batches), _UPDATED, 20_000)


def _sharded(keys: DataFrame, filters: DataFrame | None, forget: bool = False, all_new: bool = False) -> DataFrame:
    rows = keys if filters is None else keys.unionByName(filters.withColumn("key", F.lit(None).cast("binary")))
    dealt = rows.repartition(shuffle_partitions(keys.sparkSession), "shard")
    ordered = dealt.sortWithinPartitions("shard", F.col("filter").isNull(), "key")
    return freeze(ordered.mapInArrow(_update_filters(forget, all_new), ddl(_UPDATED)), "filters")


def _filters(after: DataFrame) -> DataFrame:
    return after.where("filter is not null").select("shard", "filter")


def add_documents(docs: DataFrame, index: LineIndex | None = None) -> tuple[LineIndex, DataFrame]:
    """The index with ``docs`` added, and the keys (``key``) of ``docs`` that may occur in another document."""
    new = freeze(line_references(docs), "references")
    shards = index.shards if index else 1 + new.count() // LINES_PER_SHARD
    after = _sharded(new.mapInArrow(_distinct_keys(shards), ddl(_SHARD)), index and index.filters, all_new=index is None)
    candidates = freeze(after.where("key is not null").select("key").distinct(), "candidates")
    if index is None:
        return LineIndex(new, _filters(after), shards), candidates
    # False alarms: lines that no document held before get their fingerprint too.
    unheld = after.where("doubtful").select("shard", "key", "filter").join(index.references, "key", "left_anti")
    return LineIndex(index.references.unionByName(new), _filters(_sharded(unheld, _filters(after), all_new=True)), shards), candidates


def remove_documents(index: LineIndex, doc_ids: DataFrame) -> LineIndex:
    """The index without the documents of ``doc_ids`` (``doc_id``); lines that nobody else holds are forgotten."""
    left = index.references.join(doc_ids, "doc_id", "left_anti")
    gone = index.references.join(doc_ids, "doc_id", "left_semi").select("key").distinct()
    unheld = gone.join(left, "key", "left_anti")
    after = _sharded(unheld.mapInArrow(_distinct_keys(index.shards), ddl(_SHARD)), index.filters, forget=True)
    return LineIndex(freeze(left, "references"), _filters(after), index.shards)


def repeated_lines(index: LineIndex, candidates: DataFrame) -> DataFrame:
    """``doc_id, key`` of every line a document must give up, because a smaller ``doc_id`` holds it too.

    The exact count decides: only keys with references from at least two documents are returned.
    """
    held = freeze(index.references.join(candidates, "key", "left_semi"), "held")
    counts = held.groupBy("key").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    # Stored, so that the join reads two plain shuffles and Spark can split the lines that everybody has.
    return held.join(freeze(counts, "counts"), "key").where("doc_id > owner").select("doc_id", "key")


def _without_lines(batches):
    for batch in batches:
        dropped = batch.column("dropped").to_pylist()
        for doc_id, text, keys in zip(batch.column("doc_id").to_pylist(), texts(batch), dropped, strict=True):
            lines = text.split("\n")
            gone = set(keys or ())
            kept = [line for line in lines if line_key(line) not in gone] if gone else lines
            yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


def drop_repeated_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: every document without the lines that ``repeated`` takes from it."""
    by_doc = repeated.groupBy("doc_id").agg(F.collect_set("key").alias("dropped"))
    return (
        docs.select("doc_id", "text")
        .join(by_doc, "doc_id", "left")
        .mapInArrow(lambda batches: to_batches(_without_lines(batches), _KEPT), ddl(_KEPT))
    )


def deduplicate_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: each line that several documents share stays only in the smallest ``doc_id``.

    Lines compare without surrounding blanks and with A-Z lower-cased; those of fewer than 10
    characters always stay, as do repeats within one document. Null and empty texts are one empty
    line. Rows without a ``doc_id`` keep all lines and count for nobody; repeated rows of one
    document are treated alike.
    """
    index, candidates = add_documents(docs)
    return drop_repeated_lines(docs, repeated_lines(index, candidates))


def repeated_lines_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of what is left of every row of the ``documents`` table."""
    kept = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
