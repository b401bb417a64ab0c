"""Similarity join on word n-gram sets: MinHash banding proposes, full sets decide.

Documents with equal sets are one node from the start, so thousands of copies cost one row.
Nodes that share a band hash form clusters. A cluster that fits into one block is compared as a
whole on full n-gram sets. A larger one is compared bucket by bucket, a bucket being the nodes with
one band hash, if that takes fewer comparisons: texts that are half alike chain into clusters in which
few pairs ever share a band. Large groups are cut into blocks of bounded size that spread over
tasks. Blocks return link counts and a spanning forest, never all pairs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.llm.batches import ddl, shuffle_partitions, texts, to_batches
from bucketry.llm.components import connected_components
from bucketry.llm.shingles import MinHasher, choose_bands, shingle_set
from bucketry.session import freeze
from bucketry.sources.estate import read_table

BLOCK_DOCS = 1024
BLOCK_SHINGLES = 1_000_000

_SIGNED = pa.schema([("doc_id", pa.int64()), ("set_id", pa.binary()), ("size", pa.int64()), ("bands", pa.list_(pa.int64()))])
_LINKS = pa.schema([("node", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


def _signatures(words: int, bands: int, rows: int):
    hasher = MinHasher(bands, rows)

    def signed(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                shingles = shingle_set(text, words)
                set_id = hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None
                yield doc_id, set_id, len(shingles), hasher.band_hashes(shingles).tolist()

    return lambda batches: to_batches(signed(batches), _SIGNED)


def compare_block(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Boolean matrix: which sets have at least this Jaccard similarity."""
    sizes = np.array([len(s) for s in sets])
    shared, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    common = count[column] > 1
    row, column = row[common], np.unique(column[common], return_inverse=True)[1]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), np.float32)
    width = max(256, 8_000_000 // len(sets))
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        member = np.zeros((len(sets), min(width, int(column[b - 1]) - first + 1)), np.float32)
        member[row[a:b], column[a:b] - first] = 1
        overlap += member @ member.T
    alike = overlap >= similarity * (sizes[:, None] + sizes[None, :] - overlap) - 1e-6
    np.fill_diagonal(alike, False)
    return alike


def spanning_roots(alike: np.ndarray) -> list[int]:
    """For each row of a symmetric link matrix, one row that stands for all rows it is connected with."""
    root = list(range(len(alike)))

    def find(k):
        while root[k] != k:
            root[k] = k = root[root[k]]
        return k

    for k, other in zip(*map(np.ndarray.tolist, np.nonzero(np.tril(alike))), strict=True):
        root[find(other)] = find(k)
    return [find(k) for k in range(len(root))]


_BLOCK = ["cluster", "band", "hash", "i", "j"]


def _verify(words: int, similarity: float):
    """Link counts and a spanning forest for each pair of blocks."""

    def finish(block, nodes, copies, parts, bands, sets):
        if len(nodes) < 2:
            return
        alike = compare_block(sets, similarity)
        _, band, _, i, j = block
        if i != j:  # pairs within one part are compared in a block of their own
            alike &= np.array(parts)[:, None] != np.array(parts)[None, :]
        for earlier in range(band):  # a pair counts in the first bucket that it shares
            hashes = np.array([b[earlier] for b in bands])
            alike &= hashes[:, None] != hashes[None, :]
        links, root = alike @ np.array(copies), spanning_roots(alike)
        for k in np.flatnonzero(links):
            yield nodes[k], int(links[k]), nodes[root[k]]

    def rows(batches):
        block, held = None, ([], [], [], [], [])
        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in _BLOCK), strict=True)
            values = zip(*(batch.column(c).to_pylist() for c in ("node", "copies", "part", "bands")), texts(batch), strict=True)
            for key, (node, copies, part, bands, text) in zip(keys, values, strict=True):
                if key != block:
                    yield from finish(block, *held)
                    block, held = key, ([], [], [], [], [])
                elif node == held[0][-1]:  # a repeated row
                    continue
                for column, value in zip(held, (node, copies, part, bands, shingle_set(text, words)), strict=True):
                    column.append(value)
        yield from finish(block, *held)

    return lambda batches: to_batches(rows(batches), _LINKS)


def _blocks() -> F.Column:
    """How many blocks a group needs, over its rows with ``size``."""
    return F.ceil(F.greatest(F.count("*") / F.lit(BLOCK_DOCS), F.sum("size") / F.lit(BLOCK_SHINGLES)))


def comparison_groups(members: DataFrame) -> DataFrame:
    """``cluster, band, hash, blocks, node, copies, bands``: the groups in which all pairs are compared.

    ``members`` has ``cluster, node, copies, size, bands``. A group is a cluster (``band`` -1) or one
    of its buckets. Every two nodes that share a band hash meet in a group, and in one of the first
    band that they share. Buckets with the same nodes are compared once.
    """
    clusters = members.groupBy("cluster").agg(_blocks().alias("blocks"), F.count("*").alias("nodes"))
    members = freeze(members.join(clusters, "cluster"), "clusters")
    large = members.where("blocks > 1").select("cluster", "node", "copies", "size", "bands", "nodes", F.posexplode("bands").alias("band", "hash"))
    buckets = (
        large.groupBy("cluster", "band", "hash")
        .agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("content"), F.min("node").alias("least"), _blocks().alias("blocks"), F.first("nodes").alias("nodes"))
        .where("n > 1")
        .groupBy("cluster", "nodes", "n", "content", "least")
        .agg(F.min(F.struct("band", "hash", "blocks")).alias("first"))
    )
    # Every group costs at least a block's time for each of its nodes.
    effort = lambda nodes: F.col(nodes).cast("double") * F.greatest(F.col(nodes), F.lit(BLOCK_DOCS // 8))
    split = buckets.groupBy("cluster", "nodes").agg(F.sum(effort("n")).alias("effort")).where(F.col("effort") < effort("nodes")).select("cluster")
    split = freeze(split, "split")
    chosen = buckets.join(split, "cluster", "left_semi").select("cluster", "first.*")
    columns = ["cluster", "band", "hash", "blocks", "node", "copies", "bands"]
    whole = members.join(split, "cluster", "left_anti").withColumns({"band": F.lit(-1), "hash": F.lit(0).cast("bigint"), "bands": F.lit(None).cast("array<bigint>")})
    return whole.select(columns).unionByName(large.join(chosen, ["cluster", "band", "hash"]).select(columns))


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """``doc_id, class_id, links`` for every document.

    Two documents are linked if the Jaccard similarity of their sets of ``words``-word shingles is
    at least ``similarity``; ``links`` counts the linked documents, copies included. A class is a
    connected component of links, named by its smallest ``doc_id``. Bands and rows are chosen so
    that a pair at the threshold is found with probability ``recall``; closer pairs are found more
    surely still.

    A text of fewer words is one shingle; a null, empty or wordless text links to nothing and is
    its own class. Repeated rows of one document count as copies of it and should have one text.
    Rows without a ``doc_id`` are left out.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    signed = freeze(docs.mapInArrow(_signatures(words, *choose_bands(similarity, recall)), ddl(_SIGNED)), "signatures")
    sets = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("size").alias("size"), F.first("bands").alias("bands")
    )
    sets = freeze(sets, "sets")
    banded = sets.select("node", F.posexplode("bands").alias("band", "hash"))
    heads = banded.groupBy("band", "hash").agg(F.min("node").alias("head"), F.max("node").alias("last")).where("head < last")
    candidates = banded.join(heads, ["band", "hash"]).select(F.col("node").alias("a"), F.col("head").alias("b"))
    clusters = connected_components(candidates).withColumnRenamed("component", "cluster")

    groups = comparison_groups(clusters.join(sets.select("node", "copies", "size", "bands"), "node"))
    placed = groups.withColumn("part", F.pmod(F.xxhash64("node"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    blocks = (
        placed.join(docs, placed["node"] == docs["doc_id"])
        .select("cluster", "band", "hash", "node", "copies", "part", "bands", "text", others.alias("other"))
        .withColumn("i", F.least("part", "other"))
        .withColumn("j", F.greatest("part", "other"))
        .repartition(shuffle_partitions(spark), *_BLOCK)
        .sortWithinPartitions(*_BLOCK, "node")
        .select(*_BLOCK, "node", "copies", "part", "bands", "text")
    )
    links = freeze(blocks.mapInArrow(_verify(words, similarity), ddl(_LINKS)), "links")
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (
        sets.select("set_id", "node", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("near")), "node", "left")
        .join(classes, "node", "left")
        .withColumn("class_id", F.coalesce("component", "node"))
    )
    return signed.join(named, "set_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce(F.col("copies") - 1 + F.coalesce("near", F.lit(0)), F.lit(0)).alias("links"),
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest ``doc_id``, with all columns. Rows without a ``doc_id`` stay."""
    dropped = near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicates_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every row of the ``documents`` table."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def near_dedup_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: one document of each group of near duplicates."""
    return drop_near_duplicates(docs)
