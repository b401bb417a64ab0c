"""Word shingles of a text as 64-bit hashes, and MinHash signatures over them.

A word is a run of letters and digits of the lower-cased text, where every character outside
ASCII counts as a letter. All hashes are the same in every process.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np

WORD_BYTE = np.array([c >= 0x80 or chr(c).isalnum() for c in range(256)])
_IS_WORD_BYTE = WORD_BYTE.tobytes()
# Words of more bytes are hashed one by one.
LONG_WORD = 24
_FIRST_BYTES = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_PLACES = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that each output bit depends on all input bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(text: str) -> np.ndarray:
    """One 64-bit hash per word, in order."""
    return word_hashes_of_all([text])[0]


def word_hashes_of_all(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of several texts in a row, and where each text begins in them (with the end of the last)."""
    encoded = [text.lower().encode("utf-8", "replace") for text in texts]
    data = b" %b        " % b" ".join(encoded)  # room to read 8 bytes from any letter
    inside = np.frombuffer(data.translate(_IS_WORD_BYTE), bool)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    first, lengths = edges[::2], edges[1::2] - edges[::2]
    eight = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    total = eight[first] & _FIRST_BYTES[np.minimum(lengths, 8)]
    for at in range(8, LONG_WORD, 8):
        longer = np.flatnonzero(lengths > at)
        if not len(longer):
            break
        total[longer] = mix(total[longer]) + (eight[first[longer] + at] & _FIRST_BYTES[np.minimum(lengths[longer] - at, 8)])
    else:
        for k in np.flatnonzero(lengths > LONG_WORD).tolist():
            word = data[first[k] : first[k] + lengths[k]]
            total[k] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    begins = np.append(0, np.cumsum([len(e) + 1 for e in encoded]))
    return mix(total + lengths.astype(np.uint64) * _PLACES[0]), np.searchsorted(first, begins)


def windows(words: np.ndarray, n: int) -> np.ndarray:
    """The hash of every run of ``n`` consecutive words; of all words together if there are fewer."""
    n = min(n, len(words))
    if not n:
        return words
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total += words[k : len(words) - n + 1 + k] * _PLACES[k]
    return mix(total + np.uint64(n))


def shingle_set(text: str, n: int = 5) -> np.ndarray:
    """The distinct ``n``-word shingles of a text, sorted; none for a text without words."""
    return np.unique(windows(word_hashes(text), n))


def choose_bands(similarity: float, recall: float, max_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most selective banding that finds a pair of this similarity with this recall.

    Two sets of Jaccard similarity s agree in at least one of b bands of r rows with probability
    1 - (1 - s**r)**b. More rows mean fewer chance collisions, so the largest r is taken whose
    number of bands still fits into ``max_hashes``.
    """
    fits = [(1, 1)]
    for rows in range(1, max_hashes + 1):
        bands = 1 if similarity >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= max_hashes:
            fits.append((bands, rows))
    return fits[-1]


class MinHasher:
    """Band hashes of shingle sets."""

    def __init__(self, bands: int, rows: int, seed: int = 11):
        self.bands, self.rows = bands, rows
        rng = np.random.default_rng(seed)
        self.multiply = rng.integers(1, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.add = rng.integers(0, 2**63, bands * rows, dtype=np.uint64)

    def band_hashes(self, shingles: np.ndarray) -> np.ndarray:
        """One signed 64-bit hash per band; empty for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        least = np.full(len(self.add), np.iinfo(np.uint64).max, np.uint64)
        for at in range(0, len(shingles), 2048):
            np.minimum(least, (shingles[at : at + 2048, None] * self.multiply + self.add).min(axis=0), out=least)
        return self.combine(least)

    def combine(self, least: np.ndarray) -> np.ndarray:
        """Band hashes from the smallest values of each hash function, along the last axis."""
        rows = least.reshape(*least.shape[:-1], self.bands, self.rows)
        band = np.arange(self.bands, dtype=np.uint64)
        return mix((rows * _PLACES[: self.rows]).sum(axis=-1, dtype=np.uint64) + band).view(np.int64)
