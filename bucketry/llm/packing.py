"""Packing token sequences: a configuration linear program over the length histogram.

Only the histogram of piece lengths reaches the driver: at most ``capacity`` numbers, whatever the
size of the corpus. A configuration is a multiset of lengths that fits into one sequence. The
program asks for the fewest sequences that cover the histogram. A greedy fill often needs hardly more
sequences than all tokens together would; then it is kept. Otherwise multiplicative weights
solve the program, with a knapsack over the current prices proposing configurations, and the
better result counts. Solutions are rounded down, and what that leaves over is placed best-fit,
longest first. Spark then numbers the pieces of each length and looks up the place of each number.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketry.llm.batches import ddl, texts, to_batches
from bucketry.llm.tokens import default_tokenizer, document_ids
from bucketry.session import freeze
from bucketry.sources.estate import read_table

CAPACITY = 1024
RANKED_TOGETHER = 100_000

_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
)


def _pieces(tokenizer: str, capacity: int):
    def rows(batches):
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                ids = document_ids(text, tokenizer)
                # A long document is cut from its end, so that only its first piece can be short.
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    yield doc_id, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())

    return lambda batches: to_batches(rows(batches), _PIECES, 10_000)


def best_configuration(prices: np.ndarray) -> Counter:
    """The lengths that fit into one sequence and are worth most; ``prices[k]`` is for length k, 0 if it isn't sold."""
    capacity = len(prices) - 1
    sold = np.flatnonzero(prices)
    value, last = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(int(sold[0]), capacity + 1):
        fits = sold[: np.searchsorted(sold, room, "right")]
        worth = value[room - fits] + prices[fits]
        k = int(worth.argmax())
        value[room], last[room] = worth[k], fits[k]
    chosen, room = Counter(), capacity
    while room and last[room]:
        chosen[int(last[room])] += 1
        room -= int(last[room])
    return chosen


def fill_configurations(histogram: dict[int, int], capacity: int, rate: float = 0.05, steps: int = 1500) -> list[tuple[Counter, float]]:
    """A greedy cover: configurations with the (fractional) number of sequences that use them.

    Prices start a little steeper than proportional to length, so that of two full sequences the
    one with longer pieces is worth more and short pieces are left to fill gaps. The most valuable
    configuration is used as often as its scarcest length allows, and the prices of the lengths it
    covers fall by a factor exponential in the covered share. It ends when all demand is covered.
    """
    demand = np.zeros(capacity + 1)
    for length, count in histogram.items():
        demand[length] = count
    prices = np.where(demand > 0, (np.arange(capacity + 1) / capacity) ** 1.05, 0)
    covered, used = np.zeros(capacity + 1), []
    for _ in range(steps):
        open_prices = np.where(covered < demand, prices, 0)
        if not open_prices.any():
            break
        chosen = best_configuration(open_prices)
        times = min((demand[k] - covered[k]) / n for k, n in chosen.items())
        used.append((chosen, times))
        for k, n in chosen.items():
            covered[k] += n * times
            if demand[k] - covered[k] < 1e-6:
                covered[k] = demand[k]
            prices[k] *= np.exp(-rate * n * times / demand[k])
    return used


def solve_configurations(histogram: dict[int, int], capacity: int, rate: float = 0.5, most_steps: int = 1500) -> list[tuple[Counter, float]]:
    """The configuration program by multiplicative weights: like ``fill_configurations``, most used first.

    Every step uses the most valuable configuration a little, until its scarcest length is covered
    by a tenth more. Weights fall exponentially with the covered share, also beyond full cover, so
    lengths that are hard to cover set the prices. The sum is scaled until it covers everything.
    """
    demand = np.zeros(capacity + 1)
    for length, count in histogram.items():
        demand[length] = count
    sold = demand > 0
    share, used = np.zeros(capacity + 1), Counter()
    for _ in range(min(most_steps, 100 * len(histogram))):
        weights = np.exp(-rate * (share - share[sold].min()))
        chosen = best_configuration(np.where(sold, np.maximum(weights, 1e-200) / np.maximum(demand, 1), 0))
        times = min(demand[k] / n for k, n in chosen.items()) / 10
        used[tuple(sorted(chosen.items()))] += times
        for k, n in chosen.items():
            share[k] += n * times / demand[k]
    least = share[sold].min()
    return [(Counter(dict(c)), times / least) for c, times in used.most_common()] if least else []


def pack_histogram(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[list[int], int]]:
    """``(lengths, times)``: the contents of sequences that hold exactly the pieces of the histogram."""
    histogram = {k: n for k, n in histogram.items() if n}
    if not histogram:
        return []
    count = lambda packed: sum(times for _, times in packed)
    filled = _round(fill_configurations(histogram, capacity), histogram, capacity)
    # Within a thousandth of what all tokens together need, the weights would not come closer.
    if count(filled) <= 1.001 * -(-sum(k * n for k, n in histogram.items()) // capacity):
        return filled
    return min(filled, _round([], histogram, capacity), _round(solve_configurations(histogram, capacity), histogram, capacity), key=count)


def _round(solution: list[tuple[Counter, float]], histogram: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """Whole sequences of a fractional solution, and the remaining pieces best-fit."""
    left = Counter(histogram)
    packed: list[tuple[list[int], int]] = []
    for chosen, times in solution:
        whole = min(int(times + 1e-6), *(left[k] // n for k, n in chosen.items()))
        if whole:
            packed.append((sorted(chosen.elements(), reverse=True), whole))
            left.subtract({k: n * whole for k, n in chosen.items()})
    return packed + _best_fit(left, capacity, packed)


def _best_fit(left: Counter, capacity: int, packed: list[tuple[list[int], int]]) -> list[tuple[list[int], int]]:
    """Place the remaining pieces, longest first, where they leave the least room; ``packed`` sequences with room take part."""
    groups: list[tuple[int, int, list[int]]] = []  # room, number of sequences, lengths; in order of room
    for lengths, times in packed:
        if (room := capacity - sum(lengths)) > 0:
            insort(groups, (room, times, lengths))
    packed[:] = [(lengths, times) for lengths, times in packed if sum(lengths) == capacity]
    for length in sorted((k for k, n in left.items() if n > 0), reverse=True):
        count = left[length]
        while count:
            at = bisect_left(groups, (length,))
            if at == len(groups):
                each = capacity // length
                if count >= each:
                    insort(groups, (capacity - each * length, count // each, [length] * each))
                if count % each:
                    insort(groups, (capacity - count % each * length, 1, [length] * (count % each)))
                break
            room, times, lengths = groups.pop(at)
            placed = min(count, times)
            if times > placed:
                insort(groups, (room, times - placed, lengths))
            insort(groups, (room - length, placed, [*lengths, length]))
            count -= placed
    return [(lengths, times) for _, times, lengths in groups]


def _places(packed: list[tuple[list[int], int]]) -> list[tuple[int, int, int, int, int]]:
    """``length, first, last, sequence, offset``: where the pieces numbered first..last of a length go."""
    places, next_number, sequence = [], Counter(), 0
    for lengths, times in packed:
        offset = 0
        for length in lengths:
            first = next_number[length]
            places.append((length, first, first + times - 1, sequence, offset))
            next_number[length] += times
            offset += length
        sequence += times
    return places


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset`` for every piece of every document.

    A document is its token ids (null text: none) and an end mark. Only documents longer than
    ``capacity`` are cut, into full pieces after a first one that may be shorter. ``start`` counts
    the document's ids before the piece, ``ids_crc32`` is the checksum of its ids as little-endian
    32-bit numbers, and the pieces of a sequence follow each other from offset 0 without gaps.
    Sequences of one full piece have negative numbers. Repeated rows are packed once each; rows
    without a ``doc_id`` are packed too.
    """
    spark = docs.sparkSession
    pieces = freeze(docs.select("doc_id", "text").mapInArrow(_pieces(tokenizer, capacity), ddl(_PIECES)), "pieces")
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")
    )
    short = pieces.where(F.col("length") < capacity)
    histogram = {r["length"]: r["count"] for r in short.groupBy("length").count().collect()}
    groups = 1 + max(histogram.values(), default=0) // RANKED_TOGETHER
    short = short.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    first = short.groupBy("length", "group").count().select(
        "length", "group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier")
    )
    numbered = short.withColumn(
        "number", F.row_number().over(Window.partitionBy("length", "group").orderBy("doc_id", "piece")) - 1
    ).join(first, ["length", "group"])
    places = spark.createDataFrame(
        _places(pack_histogram(histogram, capacity)), "length bigint, first bigint, last bigint, sequence bigint, offset bigint"
    )
    number = F.col("number") + F.col("earlier")
    # Places are at most a few per length and configuration, whatever the number of pieces.
    placed = numbered.join(F.broadcast(places), "length").where((number >= F.col("first")) & (number <= F.col("last")))
    return placed.select(*pieces.columns, (F.col("sequence") + number - F.col("first")).alias("sequence_id"), "offset").unionByName(full)


def pack_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of the ``documents`` table in sequences of 1024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())


def packing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the packed sequences of all documents."""
    return pack_documents(docs, default_tokenizer())
