"""Passages that repeat across documents, wherever they stand in the text.

Copied passages rarely respect line ends, so paragraphs are cut by content: among every ``REACH``
neighbouring word pairs the one with the smallest hash starts a paragraph of ``PARAGRAPH`` words.
Two copies of a passage therefore contain the same paragraphs whatever surrounds them, and of
``PARAGRAPH + REACH - 1`` copied words always at least one.

Equal paragraphs are one node from the start. Different ones meet in MinHash bands over five-word
shingles, and all that share a band are compared on their full shingle sets, in blocks of bounded
size. Alike paragraphs form a family, of which the smallest ``doc_id`` that holds one keeps its
copy. So every shared paragraph stays somewhere, also where no document holds all that its
neighbours share. Neighbouring paragraphs with the same keeper grow into passages.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketry.llm.batches import ddl, pieces, shuffle_partitions, texts, to_batches
from bucketry.llm.components import connected_components
from bucketry.llm.near_dedup import BLOCK_DOCS, compare_block, spanning_roots
from bucketry.llm.shingles import WORD_BYTE, MinHasher, mix, windows, word_hashes_of_all
from bucketry.session import freeze
from bucketry.sources.estate import read_table

PARAGRAPH = 16
REACH = 21
SHINGLE = 5
SIMILARITY = 0.8
# Two paragraphs at the threshold share a band in 95 % of cases; closer ones more surely.
BANDS, ROWS = 3, 2
# Up to so many paragraphs, comparing sets one by one is faster than a matrix.
FEW = 16
_WITHIN = np.arange(PARAGRAPH - SHINGLE + 1)
_PAIR = np.uint64(0x9E3779B97F4A7C15)  # odd, so that the order of the two words matters
_TILES = np.minimum(np.arange(0, PARAGRAPH, SHINGLE), PARAGRAPH - SHINGLE)
# Odd, one for each shingle that covers a paragraph.
_PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)

_PARAGRAPHS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("content", pa.int64())])
_BANDED = pa.schema([*_PARAGRAPHS, ("bands", pa.list_(pa.int64()))])
_MEMBER = ("band", "i", "j", "part", "content")
_SETS = pa.schema([*((name, pa.int64()) for name in _MEMBER), ("shingles", pa.list_(pa.int32()))])
_ALIKE = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def paragraph_starts(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where paragraphs start in the words of several texts, text ``k`` being ``words[bounds[k]:bounds[k + 1]]``.

    A text of fewer than ``PARAGRAPH`` words has none; one too short for a whole reach has one.
    """
    pairs = words[:-1] * _PAIR + words[1:]
    begins, places = bounds[:-1], np.diff(bounds) - PARAGRAPH + 1
    short = np.flatnonzero((places > 0) & (places <= REACH)).tolist()
    starts = np.array([begins[k] + pairs[begins[k] : begins[k] + places[k]].argmin() for k in short], np.int64)
    if not (places > REACH).any():
        return starts
    least, width = pairs, 1
    while width < REACH:
        step = min(width, REACH - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    # The place of the smallest pair (the first of equal ones) only moves when another is smaller or it drops out.
    moved = np.flatnonzero((least[1:] != least[:-1]) | (pairs[: len(least) - 1] == least[:-1])) + 1
    moved = np.append(moved, begins[places > REACH])
    text = np.searchsorted(bounds, moved, "right") - 1
    moved = moved[moved + REACH <= (begins + places)[text]]  # a reach never leaves its text
    return np.unique(np.append(starts, pairs[moved[:, None] + np.arange(REACH)].argmin(axis=1) + moved))


def _cut(batches):
    """``doc_ids, starts, contents, shingles`` of the paragraphs of some documents at a time; a column of shingles for each."""
    for piece in (piece for batch in batches for piece in pieces(batch)):
        words, bounds = word_hashes_of_all(list(texts(piece)))
        starts = paragraph_starts(words, bounds)
        if len(starts):
            text = np.searchsorted(bounds, starts, "right") - 1
            shingles = windows(words, SHINGLE)[_WITHIN[:, None] + starts]
            # Shingles side by side cover all words of a paragraph.
            contents = mix((shingles[_TILES] * _PLACES[:, None]).sum(axis=0, dtype=np.uint64)).view(np.int64)
            yield piece.column("doc_id").to_numpy()[text], starts - bounds[text], contents, shingles


def _paragraphs(batches):
    """Every paragraph with a hash of its words."""
    for doc_ids, starts, contents, _ in _cut(batches):
        yield pa.RecordBatch.from_arrays([pa.array(doc_ids), pa.array(starts), pa.array(contents)], schema=_PARAGRAPHS)


def _banded_paragraphs(batches):
    """The paragraphs with their bands, but for those that the task has just returned."""
    hasher = MinHasher(BANDS, ROWS)
    recent = np.zeros(1 << 20, np.int64)
    for doc_ids, starts, contents, shingles in _cut(batches):
        slot = contents & (len(recent) - 1)
        new = recent[slot] != contents
        recent[slot] = contents
        offsets = np.arange(new.sum() + 1, dtype=np.int32) * BANDS
        bands = pa.ListArray.from_arrays(pa.array(offsets), pa.array(_bands(hasher, shingles[:, new]).ravel()))
        yield pa.RecordBatch.from_arrays([*(pa.array(c[new]) for c in (doc_ids, starts, contents)), bands], schema=_BANDED)


def _bands(hasher: MinHasher, shingles: np.ndarray) -> np.ndarray:
    """One row of band hashes for each column of ``shingles``."""
    bands = np.empty((shingles.shape[1], BANDS), np.int64)
    for at in range(0, len(bands), 512):
        some = shingles[:, at : at + 512]
        least = [(some * multiply + add).min(axis=0) for multiply, add in zip(hasher.multiply, hasher.add, strict=True)]
        bands[at : at + 512] = hasher.combine(np.stack(least, axis=1))
    return bands


def _shingle_sets(batches):
    """The shingles of the wanted paragraphs of each document, as 32-bit hashes."""
    for piece in (piece for batch in batches for piece in pieces(batch)):
        words, bounds = word_hashes_of_all(list(texts(piece)))
        wanted = piece.column("wanted")
        members = wanted.flatten()
        starts = members.field("start").to_numpy() + np.repeat(bounds[:-1], np.diff(wanted.offsets.to_numpy()))
        shingles = windows(words, SHINGLE).astype(np.uint32).view(np.int32)[starts[:, None] + _WITHIN]
        offsets = pa.array(np.arange(len(members) + 1, dtype=np.int32) * len(_WITHIN))
        lists = pa.ListArray.from_arrays(offsets, pa.array(shingles.ravel()))
        yield pa.RecordBatch.from_arrays([*map(members.field, _MEMBER), lists], schema=_SETS)


def _compare(batches):
    """Links that connect the alike paragraphs of each block."""

    def finish(block, contents, parts, sets):
        within = block and block[1] == block[2]  # other blocks leave out pairs of one part
        if len(contents) <= FEW:
            for k, one in enumerate(sets):
                for j in range(k):
                    common = len(one & sets[j])
                    if common >= SIMILARITY * (len(one) + len(sets[j]) - common) and (within or parts[j] != parts[k]):
                        yield contents[k], contents[j]
            return
        alike = compare_block([np.array(list(s)) for s in sets], SIMILARITY)
        if not within:
            alike &= np.array(parts)[:, None] != np.array(parts)[None, :]
        if alike.any():
            yield from ((contents[k], contents[r]) for k, r in enumerate(spanning_roots(alike)) if k != r)

    block, held = None, ([], [], [])
    for batch in batches:
        keys = zip(*(batch.column(c).to_numpy().tolist() for c in ("band", "i", "j")), strict=True)
        shingles = batch.column("shingles").flatten().to_numpy().reshape(-1, len(_WITHIN)).tolist()
        values = zip(batch.column("content").to_numpy().tolist(), batch.column("part").to_numpy().tolist(), map(frozenset, shingles), strict=True)
        for key, value in zip(keys, values, strict=True):
            if key != block:
                if len(held[0]) > 1:
                    yield from finish(block, *held)
                block, held = key, ([], [], [])
            for column, part in zip(held, value, strict=True):
                column.append(part)
    yield from finish(block, *held)


def _families(docs: DataFrame) -> DataFrame:
    """``content, family`` of paragraphs that are alike but not equal.

    Paragraphs are cut anew here, which costs less than storing their bands.
    """
    banded = docs.mapInArrow(_banded_paragraphs, ddl(_BANDED)).select("doc_id", "start", "content", F.explode("bands").alias("band"))
    in_band = Window.partitionBy("band").orderBy("content")
    whole_band = in_band.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # shares the sort with lag
    variants = freeze(
        banded.withColumn("before", F.lag("content").over(in_band))
        .withColumn("several", F.first("content").over(whole_band) < F.last("content").over(whole_band))
        .where("several and (before is null or before <> content)")
        .select("band", "content", "doc_id", "start"),
        "variants",
    )
    extent = variants.groupBy("band").agg(F.ceil(F.count("*") / F.lit(BLOCK_DOCS)).alias("blocks"))
    wanted = (
        variants.join(extent, "band")
        .withColumn("part", F.pmod(F.xxhash64("content"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
        .withColumn("i", F.least("part", "other"))
        .withColumn("j", F.greatest("part", "other"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct(*_MEMBER, "start")).alias("wanted"))
    )
    blocks = (
        docs.join(wanted, "doc_id")
        .mapInArrow(_shingle_sets, ddl(_SETS))
        .repartition(shuffle_partitions(docs.sparkSession), "band", "i", "j")
        .sortWithinPartitions("band", "i", "j")
    )
    alike = freeze(blocks.mapInArrow(lambda b: to_batches(_compare(b), _ALIKE), ddl(_ALIKE)), "alike")
    return connected_components(alike).select(F.col("node").alias("content"), F.col("component").alias("family"))


def _shared_paragraphs(docs: DataFrame) -> DataFrame:
    """``doc_id, start, keep_id`` of every paragraph whose family has members in several documents; ``keep_id`` is the first."""
    paragraphs = freeze(docs.mapInArrow(_paragraphs, ddl(_PARAGRAPHS)), "paragraphs")
    families = _families(docs)
    contents = freeze(
        paragraphs.groupBy("content")
        .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .join(families, "content", "left")
        .where("first < last or family is not null")
        .select("content", "first", "last", F.coalesce("family", "content").alias("family")),
        "contents",
    )
    shared = contents.groupBy("family").agg(F.min("first").alias("keep_id"), F.max("last").alias("last")).where("keep_id < last")
    # Stored, so that the join reads two plain shuffles and Spark can split paragraphs that everybody has.
    wanted = freeze(contents.join(shared.select("family", "keep_id"), "family").select("content", "keep_id"), "shared")
    return paragraphs.select("doc_id", "start", "content").join(wanted, "content").select("doc_id", "start", "keep_id")


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id, first_word, end_word, keep_id, removed``: every passage that another document holds too.

    Words are runs of letters and digits, counted from 0, ``end_word`` excluded. The document
    ``keep_id``, the smallest that holds the paragraphs of the passage, keeps them and the others
    are to be removed. What a document keeps is never part of a passage to be removed from it;
    passages with different keepers may overlap. A copy of at least
    ``PARAGRAPH + REACH - 1`` words is always found, up to fewer than ``REACH`` words at its ends.
    Repeats within one document only, and passages shorter than ``PARAGRAPH`` words, are not
    reported; null and empty texts have none. Rows without a ``doc_id`` take no part. Repeated
    rows of a document should agree.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    along = Window.partitionBy("doc_id").orderBy("start")
    kept = F.when(F.col("doc_id") == F.col("keep_id"), F.col("start"))
    # Where a paragraph to be removed overlaps kept ones, only the words between them go.
    placed = (
        _shared_paragraphs(docs)
        .withColumn("before", F.max(kept).over(along.rangeBetween(1 - PARAGRAPH, 0)) + PARAGRAPH)
        .withColumn("after", F.min(kept).over(along.rangeBetween(0, PARAGRAPH - 1)))
        .withColumn("removed", F.col("doc_id") > F.col("keep_id"))
        .withColumn("first_word", F.when(F.col("removed"), F.greatest("start", "before")).otherwise(F.col("start")))
        .withColumn("end_word", F.when(F.col("removed"), F.least(F.col("start") + PARAGRAPH, "after")).otherwise(F.col("start") + PARAGRAPH))
        .where("first_word < end_word")
    )
    # Paragraphs that overlap or follow each other within the reach of a cut belong to one passage.
    by_keeper = Window.partitionBy("doc_id", "keep_id").orderBy("first_word", "end_word")
    gap = F.col("first_word") - F.lag("end_word").over(by_keeper)
    opens = F.when(gap.isNull() | (gap > REACH - PARAGRAPH), F.col("first_word"))
    return (
        placed.withColumn("opens", opens)
        .withColumn("opens", F.max("opens").over(by_keeper))
        .groupBy("doc_id", F.col("opens").alias("first_word"), "keep_id", "removed")
        .agg(F.max("end_word").alias("end_word"))
        .select("doc_id", "first_word", "end_word", "keep_id", "removed")
    )


def drop_repeated_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """``doc_id, text``: every document without the passages that ``passages`` removes from it."""
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])

    def rows(batches):
        for batch in batches:
            removed = batch.column("removed").to_pylist()
            for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), texts(batch), removed, strict=True):
                data = text.encode("utf-8", "replace")
                edges = np.flatnonzero(np.diff(WORD_BYTE[np.frombuffer(data, np.uint8)], prepend=False, append=False))
                kept, at = [], 0
                for span in sorted(spans or (), key=lambda s: s["first_word"]):
                    kept.append(data[at : edges[2 * span["first_word"]]])
                    at = max(at, int(edges[2 * span["end_word"] - 1]))
                yield doc_id, (b"".join(kept) + data[at:]).decode("utf-8")

    by_doc = passages.where("removed").groupBy("doc_id").agg(F.collect_list(F.struct("first_word", "end_word")).alias("removed"))
    joined = docs.select("doc_id", "text").join(by_doc, "doc_id", "left")
    return joined.mapInArrow(lambda batches: to_batches(rows(batches), schema), ddl(schema))


def repeated_passages_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every repeated passage of the ``documents`` table."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
