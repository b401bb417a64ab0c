"""Token ids of a corpus as compact binary files, in the order of the documents.

Ids are packed Simple-8b: the upper 4 bits of a 64-bit word select how many ids (1 to 60) share the
other 60 bits equally. An id of more than 60 bits escapes from this: a word with selector 15 carries
its upper bits, and the next one the rest. A file holds, all little-endian and 8 bytes each unless stated:

    the packed words
    for every 1024th word, how many ids stand before it
    for every document its id, its number of token ids, and (1 byte) whether it has an id at all
    the number of documents, of ids and of words, and the letters S8BIDS01

So a reader can start at any block of words and decode it with a few array operations. The folder
also holds a Parquet table ``index`` of the files: number, file, documents, ids, and ids in all earlier ones.
It is written last: a folder without it is incomplete.
"""

from __future__ import annotations

import re
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketry.llm.batches import ddl, pieces, texts, to_batches
from bucketry.llm.tokens import default_tokenizer, document_ids
from bucketry.session import scratch_path
from bucketry.sources.estate import read_table

# Selector k says that COUNTS[k] ids of WIDTHS[k] bits fill a word.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
ESCAPE = 15
BLOCK_WORDS = 1024
TEXT_PER_FILE = 32 << 20
DECODED_AT_ONCE = 1 << 20
MAGIC = b"S8BIDS01"

_FILE = pa.schema([("part", pa.int64()), ("file", pa.string()), ("documents", pa.int64()), ("ids", pa.int64())])
_DECODED = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def pack_ids(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed words of unsigned ids, and how many words each of the consecutive lists in ``ids`` takes."""
    ids = ids.astype(np.uint64)
    ends = np.cumsum(lengths)
    room = np.repeat(ends, lengths) - np.arange(len(ids))
    chosen = np.full(len(ids), len(COUNTS) - 1)
    for selector in range(len(COUNTS) - 2, -1, -1):
        count, width = int(COUNTS[selector]), np.uint64(WIDTHS[selector])
        if count > len(ids):
            break
        wide = np.append(0, np.cumsum(ids >> width != 0))
        fits = (wide[count:] == wide[:-count]) & (room[: len(ids) - count + 1] >= count)
        if not fits.any():
            break  # more ids to a word fit nowhere either
        chosen[: len(fits)][fits] = selector
    following = (np.arange(len(ids)) + COUNTS[chosen]).tolist()
    starts, at = [], 0
    while at < len(following):
        starts.append(at)
        at = following[at]
    starts = np.array(starts, np.int64)
    selectors = chosen[starts]
    words = selectors.astype(np.uint64) << np.uint64(60)
    for selector in np.unique(selectors).tolist():
        some, count = np.flatnonzero(selectors == selector), COUNTS[selector]
        shifts = np.arange(count, dtype=np.uint64) * np.uint64(WIDTHS[selector])
        group = ids[starts[some, None] + np.arange(count)] << shifts
        words[some] |= np.bitwise_or.reduce(group, axis=1) & np.uint64((1 << 60) - 1)
    upper = ids[starts] >> np.uint64(60)
    escaped = np.flatnonzero((upper > 0) & (selectors == len(COUNTS) - 1))
    words = np.insert(words, escaped, np.uint64(ESCAPE << 60) | upper[escaped])
    starts = np.insert(starts, escaped, starts[escaped])
    bounds = np.searchsorted(starts, np.append(ends - lengths, len(ids)))
    return words, np.diff(bounds)


def ids_per_word(words: np.ndarray) -> np.ndarray:
    return np.append(COUNTS, [0, 0])[(words >> np.uint64(60)).astype(np.int64)]


def unpack_ids(words: np.ndarray) -> np.ndarray:
    """The ids in packed words."""
    selectors = (words >> np.uint64(60)).astype(np.int64)
    counts = ids_per_word(words)
    places = np.cumsum(counts) - counts
    ids = np.zeros(int(counts.sum()), np.uint64)
    for selector in np.unique(selectors).tolist():
        some = np.flatnonzero(selectors == selector)
        if selector == ESCAPE:
            continue
        width = np.uint64(WIDTHS[selector])
        shifts = np.arange(COUNTS[selector], dtype=np.uint64) * width
        ids[places[some, None] + np.arange(COUNTS[selector])] = (words[some, None] >> shifts) & ((np.uint64(1) << width) - np.uint64(1))
    escapes = np.flatnonzero(selectors == ESCAPE)
    ids[places[escapes]] |= words[escapes] << np.uint64(60)
    return ids


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(re.sub("^(file:)?/(?!/)", "file:///", path))


def _write_file(folder: str, tokenizer: str):
    """Encode the documents of a task into one file, which appears whole or not at all."""

    def write(batches):
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}.ids"
        filesystem, root = _filesystem(folder)
        staged = f"{root}/staged-{uuid.uuid4().hex}"
        blocks, doc_ids, lengths, n_ids, n_words = [], [], [], 0, 0
        out = None
        for piece in (piece for batch in batches if len(batch) for piece in pieces(batch, 1 << 20)):
            out = out or filesystem.open_output_stream(staged)
            encoded = [document_ids(text, tokenizer) for text in texts(piece)]
            lengths.append(np.array([len(ids) for ids in encoded]))
            doc_ids.append(piece.column("doc_id"))
            words, _ = pack_ids(np.concatenate(encoded), lengths[-1])
            before = n_ids + np.append(0, np.cumsum(ids_per_word(words)))
            blocks.append(before[-n_words % BLOCK_WORDS : -1 : BLOCK_WORDS])
            n_ids, n_words = int(before[-1]), n_words + len(words)
            out.write(words.astype("<u8").tobytes())
        if out is None:
            return
        ids = pa.chunked_array(doc_ids)
        with out:
            out.write(np.concatenate(blocks).astype("<i8").tobytes())
            out.write(ids.fill_null(0).to_numpy().astype("<i8").tobytes())
            out.write(np.concatenate(lengths).astype("<i8").tobytes())
            out.write(ids.is_valid().to_numpy().astype("u1").tobytes())
            out.write(np.array([len(ids), n_ids, n_words], "<i8").tobytes() + MAGIC)
        filesystem.move(staged, f"{root}/{name}")
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "documents": len(ids), "ids": n_ids}], schema=_FILE)

    return write


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, text_per_file: int = TEXT_PER_FILE) -> DataFrame:
    """Write the token ids of all documents below a new ``folder``, in ascending order of ``doc_id``; return the index.

    Each text (null: empty) is followed by an end mark. Documents without a ``doc_id`` come first, rows
    with equal ones stand in a fixed order, and both are dealt to files like all others, each of about
    ``text_per_file`` bytes of text. ``folder`` is on storage that all machines share. Texts are
    put in order first, so that each is encoded once, by the task that writes it.
    """
    docs = docs.select("doc_id", "text")
    filesystem, root = _filesystem(folder)
    filesystem.create_dir(root)
    files = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // text_per_file
    order = ["doc_id", "tie"]
    written = (
        docs.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(files, *order)
        .sortWithinPartitions(*order)
        .mapInArrow(_write_file(folder, tokenizer), ddl(_FILE))
    )
    # One row per file.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    written.withColumn("start", F.coalesce(F.sum("ids").over(earlier), F.lit(0))).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def _read_files(folder: str):
    def rows(batches):
        filesystem, root = _filesystem(folder)
        for batch in batches:
            for name, start in zip(batch.column("file").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with filesystem.open_input_file(f"{root}/{name}") as file:
                    for doc_id, begin, ids in read_documents(file):
                        yield doc_id, start + begin, len(ids), ids.astype("<u4").tobytes()

    return lambda batches: to_batches(rows(batches), _DECODED)


def read_documents(file):
    """``doc_id, start, ids`` of every document in an open file, a few blocks decoded at a time."""
    size = file.size()
    footer = file.read_at(32, size - 32)
    if footer[24:] != MAGIC:
        raise ValueError("this is not a file of packed token ids")
    n_docs, n_ids, n_words = np.frombuffer(footer, "<i8", 3).tolist()
    n_blocks = -(-n_words // BLOCK_WORDS)
    tail = file.read_at(8 * n_blocks + 17 * n_docs, 8 * n_words)
    blocks = np.append(np.frombuffer(tail, "<i8", n_blocks), n_ids)
    doc_ids = np.frombuffer(tail, "<i8", n_docs, 8 * n_blocks).tolist()
    ends = np.cumsum(np.frombuffer(tail, "<i8", n_docs, 8 * (n_blocks + n_docs)))
    has_id = np.frombuffer(tail, "u1", n_docs, 8 * n_blocks + 16 * n_docs).tolist()
    at = 0
    while at < n_docs:
        first = int(ends[at - 1]) if at else 0
        until = max(at + 1, int(np.searchsorted(ends, first + DECODED_AT_ONCE, "right")))
        low = int(np.searchsorted(blocks, first, "right")) - 1
        high = int(np.searchsorted(blocks, ends[until - 1], "left"))
        stretch = file.read_at(8 * (min(high * BLOCK_WORDS, n_words) - low * BLOCK_WORDS), 8 * low * BLOCK_WORDS)
        ids = unpack_ids(np.frombuffer(stretch, "<u8"))
        for k in range(at, until):
            end = int(ends[k])
            yield doc_ids[k] if has_id[k] else None, first, ids[first - int(blocks[low]) : end - int(blocks[low])]
            first = end
        at = until


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document in a folder of token files.

    ``start`` counts the ids of all documents before it; ``ids`` holds its ids as little-endian
    unsigned 32-bit numbers.
    """
    index = spark.read.parquet(f"{folder}/index").select("file", "start")
    return index.repartition(max(1, index.count())).mapInArrow(_read_files(folder), ddl(_DECODED))


def tokens_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``documents`` table as token files, read them back, and say where each document stands in them."""
    folder = scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), default_tokenizer(), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
