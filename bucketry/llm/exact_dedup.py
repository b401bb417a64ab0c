"""Exact deduplication: equal texts meet in a Patricia trie, whose terminal nodes name the owner.

Each input task first merges its own copies, so a text that a third of all documents share
reaches the next step once per task, not once per document. The distinct texts are then dealt
out by length and content hash, sorted, and inserted in full into a compressed radix trie per
task. Because they arrive in order, every subtree left of the latest text is complete; when a
trie outgrows its budget, finished subtrees are released as results and freed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.llm.batches import ddl, shuffle_partitions, texts, to_batches
from bucketry.session import freeze
from bucketry.sources.estate import read_table

TRIE_BYTES = 32 << 20


class PatriciaTrie:
    """Byte strings in a compressed radix trie; each terminal node holds an entry.

    A node is ``[label, children, entry]``; children are found by the first byte of their label.
    """

    def __init__(self):
        self.root = [b"", {}, None]
        self.size = 0

    def terminal(self, text: bytes) -> list:
        """The node at which ``text`` ends, added if it is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                child = [text[at:], {}, None]
                node[1][text[at]] = child
                self.size += len(text) - at + 200
                return child
            label = child[0]
            if not text.startswith(label, at):
                shared = _common_prefix(label, text, at)
                upper = [label[:shared], {label[shared]: child}, None]
                child[0] = label[shared:]
                node[1][text[at]] = upper
                self.size += 200
                child = upper
            at += len(child[0])
            node = child
        return node

    def release(self) -> Iterator[tuple[bytes, object]]:
        """Every text with its entry, in order; each subtree is freed once it has been read."""
        stack = [(b"", self.root)]
        while stack:
            prefix, node = stack.pop()
            text = prefix + node[0]
            if node[2] is not None:
                yield text, node[2]
            stack.extend((text, node[1][first]) for first in sorted(node[1], reverse=True))
            node[1] = {}
        self.__init__()


def _common_prefix(label: bytes, text: bytes, at: int) -> int:
    """How many leading bytes of ``label`` equal ``text`` from ``at``, by bisection."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


_LOCAL = pa.schema(
    [("doc_id", pa.int64()), ("text_sha256", pa.string()), ("owner", pa.int64()), ("copies", pa.int64()), ("content", pa.binary())]
)
_GROUPS = pa.schema([("owner", pa.int64()), ("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])


def _merge_within_task(better):
    """Rows for every document; the owner of each distinct text of the task also carries the text."""

    def rows(batches):
        trie = PatriciaTrie()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                node = trie.terminal(text.encode("utf-8", "replace").lower())  # bytes.lower() changes A-Z only
                if node[2] is None:
                    node[2] = []
                node[2].append(doc_id)
                trie.size += 40
                if trie.size > TRIE_BYTES:
                    yield from drain(trie)
        yield from drain(trie)

    def drain(trie):
        for content, members in trie.release():
            digest = hashlib.sha256(content).hexdigest()
            owner = better((m for m in members if m is not None), default=None)
            first = members.index(owner)
            for k, doc_id in enumerate(members):
                yield (doc_id, digest, owner, len(members), content) if k == first else (doc_id, digest, owner, None, None)

    return lambda batches: to_batches(rows(batches), _LOCAL)


def _merge_tasks(better):
    """One row per (text, task) naming the document that stays and the size of the whole group."""

    def drain(trie):
        for content, parts in trie.release():
            keep = better((owner for owner, _ in parts if owner is not None), default=None)
            total = sum(copies for _, copies in parts)
            digest = hashlib.sha256(content).hexdigest()
            for owner, _ in parts:
                yield owner, digest, keep, total

    def rows(batches):
        trie, latest = PatriciaTrie(), None
        for batch in batches:
            owners, copies = batch.column("owner").to_pylist(), batch.column("copies").to_pylist()
            for content, part in zip(batch.column("content"), zip(owners, copies, strict=True), strict=True):
                content = content.as_py()
                if trie.size > TRIE_BYTES and content != latest:
                    yield from drain(trie)
                node = trie.terminal(content)
                if node[2] is None:
                    node[2] = []
                node[2].append(part)
                latest = content
        yield from drain(trie)

    return lambda batches: to_batches(rows(batches), _GROUPS)


def exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. Of each
    group the document with the largest (or ``keep="smallest"``) ``doc_id`` stays. A row without
    a ``doc_id`` counts as a copy but never stays unless its whole group has none. Repeated rows
    of one document count as copies and share its decision. ``text_sha256`` is the lower-case hex
    digest of the lower-cased text in UTF-8.
    """
    if keep not in ("largest", "smallest"):
        raise ValueError("keep must be 'largest' or 'smallest'")
    better = max if keep == "largest" else min
    spark = docs.sparkSession
    local = freeze(docs.select("doc_id", "text").mapInArrow(_merge_within_task(better), ddl(_LOCAL)), "texts")
    groups = (
        local.where("content is not null")
        .select("owner", "copies", "content")
        .repartition(shuffle_partitions(spark), F.length("content"), F.xxhash64("content"))
        .sortWithinPartitions("content")
        .mapInArrow(_merge_tasks(better), ddl(_GROUPS))
        .distinct()
    )
    of = local.select("doc_id", "text_sha256", F.col("owner").alias("local_owner")).alias("m")
    same = (F.col("m.text_sha256") == F.col("g.text_sha256")) & F.col("m.local_owner").eqNullSafe(F.col("g.owner"))
    return of.join(groups.alias("g"), same).select(
        "m.doc_id",
        "g.keep_id",
        "g.group_size",
        F.coalesce(F.col("m.doc_id") == F.col("g.keep_id"), F.col("g.keep_id").isNull()).alias("kept"),
        "m.text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """The documents that stay, with all their columns. Rows without a ``doc_id`` are not judged and stay."""
    dropped = exact_duplicates(docs, keep).where("not kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def exact_duplicates_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The decision on every row of the ``documents`` table."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def exact_dedup_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: one document of each group of equal texts."""
    return drop_exact_duplicates(docs)
