"""Stretches of a text that repeat themselves, such as a phrase said over and over.

A run is a stretch of words in which words ``period`` apart are identical, at least twice as long
as its period and not extendable. In a run of period q at least q words in a row equal the word q
places on, so those words hold a whole aligned block of any length b with 2b <= q + 1. Hence the
search works at dyadic scales: at the scale of block length b it compares every block with the words
2b to 4b - 1 places further on. The squared differences between the block and each place are summed by one
integer convolution (a number-theoretic transform, so without rounding); where the sum is zero the
block recurs. Each such distance is then extended in both directions as far as the words agree.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import compress
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bucketry.llm.batches import pieces
from bucketry.llm.shingles import mix, windows

LEAST_WORDS = 12
# The prime 15 * 2**27 + 1 and a number whose powers are all residues.
PRIME, GENERATOR = 2013265921, 31
AT_ONCE = 1 << 16
_BLANKS = b" \t\n\r\x0b\x0c"
_IS_WORD = bytes(c not in _BLANKS for c in range(256))

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUNS_SCHEMA = "doc_id bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
_RUNS_ARROW = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


def _reduce(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime, faster than the remainder operator."""
    x -= x // PRIME * PRIME
    return x


def _powers(base: int, count: int) -> np.ndarray:
    """The first powers of a number, from 1 on, modulo the prime."""
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.append(powers, _reduce(powers * pow(base, len(powers), PRIME)))
    return powers[:count]


@lru_cache(maxsize=64)
def _twiddles(size: int, inverse: bool) -> list[np.ndarray]:
    """The factors of each stage of a transform of ``size`` numbers (a power of two), as columns."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    powers = _powers(pow(root, -1, PRIME) if inverse else root, size // 2)
    place = np.arange(size // 2)
    return [powers[(place >> s) << s][:, None] for s in range(size.bit_length() - 1)]


def transform(x: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of every column, in an order that ``transform_back`` undoes."""
    half = len(x) // 2
    for factors in _twiddles(len(x), False):
        first, second = x[:half], x[half:]
        x = np.empty_like(x)
        total = first + second
        total -= (total >= PRIME) * PRIME
        x[0::2] = total
        x[1::2] = _reduce((first - second + PRIME) * factors)
    return x


def transform_back(x: np.ndarray) -> np.ndarray:
    """Undo ``transform``, up to a factor of the number of rows."""
    half = len(x) // 2
    for factors in reversed(_twiddles(len(x), True)):
        first, second = x[0::2], _reduce(x[1::2] * factors)
        x = np.empty_like(x)
        x[:half] = _reduce(first + second)
        x[half:] = _reduce(first - second + PRIME)
    return x


def recurrences(words: np.ndarray, blocks: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(block, distance)`` for each place where the ``length`` words from a block's start on recur.

    Distances from ``2 * length`` to below ``4 * length`` are searched; for the smallest length, 2,
    from 1 on. ``words`` are numbers below ``isqrt(PRIME // length)``, so that no sum of squared
    differences reaches the prime. Of neighbouring blocks that recur at one distance the first counts.
    """
    size = 4 * length
    nearest = 1 if length == 2 else 2 * length
    reach = size - nearest
    words = np.append(words, np.full(size + length, isqrt(PRIME // length)))  # unlike any word
    squares = np.append(0, np.cumsum(words * words))
    scale = pow(size, -1, PRIME)
    found_blocks, found_distances = [], []
    columns = max(1, AT_ONCE // size)
    for at in range(0, len(blocks), columns):
        starts = blocks[at : at + columns]
        turned = np.zeros((size, len(starts)), np.int64)
        turned[:length] = _reduce(words[starts + np.arange(length - 1, -1, -1)[:, None]] * scale)
        ahead = np.zeros_like(turned)
        ahead[: reach + length - 1] = words[starts + np.arange(nearest, size + length - 1)[:, None]]
        products = transform_back(_reduce(transform(turned) * transform(ahead)))[length - 1 : length - 1 + reach]
        there = starts + np.arange(nearest, size)[:, None]
        total = squares[starts + length] - squares[starts] + squares[there + length] - squares[there]
        same = total == 2 * products
        repeated = same[:, 1:] & same[:, :-1] & (np.diff(starts) == length)
        same[:, 1:] &= ~repeated
        distance, block = np.nonzero(same)
        found_blocks.append(starts[block])
        found_distances.append(distance + nearest)
    if not found_blocks:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate(found_blocks), np.concatenate(found_distances)


class Stretches:
    """Compares stretches of words by two 31-bit hashes, in a time that does not depend on their length."""

    def __init__(self, words: np.ndarray):
        self.size = len(words)
        self.hashes = []
        for base in (1000003, 998244353):
            values = (mix(words.view(np.uint64) + np.uint64(base)) % np.uint64(PRIME)).astype(np.int64)
            powers = _powers(base, self.size + 1)
            self.hashes.append((_reduce(np.append(0, np.cumsum(_reduce(values * powers[:-1])))), powers))

    def equal(self, left: np.ndarray, right: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the words from ``left`` on and those from ``right`` on (further to the right) are equal."""
        same = np.ones(len(left), bool)
        for sums, powers in self.hashes:
            first, second = sums[left + length] - sums[left] + PRIME, sums[right + length] - sums[right] + PRIME
            same &= _reduce(_reduce(first) * powers[right - left]) == _reduce(second)
        return same

    def shared(self, left: np.ndarray, right: np.ndarray, forward: bool) -> np.ndarray:
        """How many equal words follow ``left`` and ``right``, or stand before them."""
        low, high = np.zeros(len(left), np.int64), self.size - right if forward else left.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = 0 if forward else middle
            same = self.equal(left - back, right - back, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _smallest_periods(runs: np.ndarray) -> np.ndarray:
    """Each stretch once, with the smallest period found for it."""
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    other = (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)
    return runs[np.append(True, other)[: len(runs)]]


def find_runs(words: np.ndarray, room: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """``start, end, period`` of every run of at least ``least`` words (6 or more), by start and period.

    ``words`` are numbers that differ between texts, so that no run crosses from one into the next;
    ``room`` is how many words each has left in its text, itself included.
    """
    # In every run a stretch of half the least length occurs twice; words outside such stretches are passed over.
    stretch = least // 2
    runs = np.empty((0, 3), np.int64)
    if len(words) < least:
        return runs
    grams = windows(words.view(np.uint64), stretch)
    order = np.argsort(grams)
    twice = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    begins = np.zeros(len(words) + 1, bool)
    begins[order[twice]] = begins[order[twice + 1]] = True
    passed = np.append(0, np.cumsum(begins[:-1]))
    covered = passed[1:] > passed[np.maximum(np.arange(len(words)) - stretch + 1, 0)]
    uncovered = np.append(0, np.cumsum(~covered))
    hashes = mix(words.view(np.uint64)) >> np.uint64(32)
    stretches = Stretches(words)
    holder = np.full(len(words), -1)  # a run found at an earlier scale that holds the word
    length, longest = 2, int(room.max())
    while 4 * length <= max(longest, 8):
        blocks = np.arange(0, len(words) - length, length)
        blocks = blocks[(uncovered[blocks + length] == uncovered[blocks]) & (room[blocks] > length)]
        values = (hashes % np.uint64(isqrt(PRIME // length))).astype(np.int64)
        starts, distances = recurrences(values, blocks, length)
        # Inside a run, multiples of its period lead to the same run again.
        known = holder[starts + length // 2]
        if len(runs):
            begin, end, period = runs[known].T
            again = (known >= 0) & (begin <= starts) & (starts + distances + length <= end) & (distances % period == 0)
            starts, distances = starts[~again], distances[~again]
        before, after = (stretches.shared(starts, starts + distances, forward) for forward in (False, True))
        new = np.stack([starts - before, starts + after + distances, distances], axis=1)
        size = new[:, 1] - new[:, 0]
        new = _smallest_periods(new[(after > 0) & (size >= np.maximum(least, 2 * distances))])
        for k, (begin, end, _) in enumerate(new.tolist(), len(runs)):
            holder[begin:end] = k
        runs = np.concatenate([runs, new])
        length *= 2
    runs = _smallest_periods(runs)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _number_words(data: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts as numbers that differ between words and between texts, and where each text begins."""
    joined = b" %b " % b" ".join(data)
    inside = np.frombuffer(joined.translate(_IS_WORD), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    first, lengths = edges[::2], edges[1::2] - edges[::2]
    ends = np.append(0, np.cumsum(lengths))
    letters = joined.translate(None, _BLANKS)
    column = pa.Array.from_buffers(pa.large_binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(letters)])
    coded = column.dictionary_encode()
    begins = np.searchsorted(first, np.append(0, np.cumsum([len(d) + 1 for d in data])) + 1)
    text = np.repeat(np.arange(len(data)), np.diff(begins))
    return coded.indices.to_numpy().astype(np.int64) + text * len(coded.dictionary), begins


def _runs_of_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    data = [value or b"" for value in batch.column("text").cast(pa.binary()).to_pylist()]
    words, begins = _number_words(data)
    counts = np.diff(begins)
    room = np.repeat(begins[1:], counts) - np.arange(len(words))
    runs = find_runs(words, room) if len(words) else np.empty((0, 3), np.int64)
    change = np.bincount(runs[:, 0] + runs[:, 2], minlength=len(words) + 1) - np.bincount(runs[:, 1], minlength=len(words) + 1)
    kept = np.cumsum(change)[: len(words)] == 0
    bounds = np.searchsorted(runs[:, 0], begins)
    owner = np.repeat(np.arange(len(data)), np.diff(bounds))
    collapsed = []
    for k, text in enumerate(data):
        parts = text.split()  # at the six ASCII blanks
        if bounds[k] < bounds[k + 1]:
            parts = compress(parts, kept[begins[k] : begins[k + 1]].tolist())
        collapsed.append(b" ".join(parts))
    listed = pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - begins[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], fields=list(_RUN)
    )
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id").cast(pa.int64()),
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), listed),
            pa.array(collapsed, pa.binary()).cast(pa.string()),
        ],
        schema=_RUNS_ARROW,
    )


def collapse_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, runs, collapsed`` for every document: its repetitive stretches, and its text without the repeats.

    ``runs`` lists ``start`` (word number from 0), ``length`` and smallest ``period`` of every run of
    12 words or more, by start and period. ``collapsed`` keeps the first period of each run and all
    words outside runs, joined by single blanks. Words are what stands between ASCII blanks, compared
    exactly. A null, empty or blank text has no runs and collapses to an empty one. Repeated rows and
    rows without a ``doc_id`` are treated one by one; further columns are ignored.
    """

    def work(batches):
        for batch in batches:
            for piece in pieces(batch, 4 << 20):
                yield _runs_of_batch(piece)

    return docs.select("doc_id", "text").mapInArrow(work, RUNS_SCHEMA)
