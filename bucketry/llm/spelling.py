"""Spelling variants: rare words that differ by one character from a much more frequent one.

Words are compared as sets of letters, where the second "a" of a word is another element than the
first. One inserted, deleted or replaced character changes at most two elements. The elements are dealt
to four parts, so two of the parts stay as they are, and every choice of two parts gives a signature:
near words share at least one exactly. The edit also leaves the first three or the last three
characters alone, which become part of the signature. Spark joins words on equal signatures and
verifies the edit distance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bucketry.llm.shingles import mix
from bucketry.session import freeze

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_TIMES = 2
# A form must occur at least so many times as often as its variant.
DOMINANCE = 10
PARTS, CHANGED = 4, 2

_SIGNED = pa.schema([("signature", pa.int64()), ("word", pa.string())])


def signatures(words: list[str]) -> np.ndarray:
    """The signatures of each word, one row per word; words have at least seven characters."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths)
    begins = ends - lengths
    owner = np.repeat(np.arange(len(words)), lengths)
    letters = codes[np.lexsort((codes, owner))]
    place = np.arange(len(codes))
    another = np.append(True, (np.diff(letters) != 0) | (np.diff(owner) != 0))[: len(codes)]
    earlier = place - np.maximum.accumulate(np.where(another, place, 0))
    elements = mix((letters << np.uint64(32)) + earlier.astype(np.uint64) + np.uint64(1))
    parts = np.zeros((len(words), PARTS), np.uint64)
    np.add.at(parts, (owner, (elements >> np.uint64(40)).astype(np.int64) % PARTS), elements)
    made = []
    for side, edge in enumerate((begins, ends - 3)):
        kept = mix((codes[edge] << np.uint64(42)) + (codes[edge + 1] << np.uint64(21)) + codes[edge + 2] + np.uint64(side << 63))
        for k, chosen in enumerate(combinations(range(PARTS), PARTS - CHANGED)):
            made.append(mix(mix(parts[:, chosen].sum(axis=1, dtype=np.uint64) + np.uint64(k)) + kept))
    return np.stack(made, axis=1).view(np.int64)


def _sign(batches):
    for batch in batches:
        if len(batch):
            signed = signatures(batch.column("word").to_pylist())
            words = batch.column("word").take(pa.array(np.repeat(np.arange(len(batch)), signed.shape[1])))
            yield pa.RecordBatch.from_arrays([pa.array(signed.ravel()), words], schema=_SIGNED)


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``, in both directions, for distinct words one inserted, deleted or replaced character apart."""
    signed = words.select("word").mapInArrow(_sign, "signature bigint, word string")
    pairs = (
        signed.alias("a")
        .join(signed.alias("b"), "signature")
        .where("a.word < b.word and abs(char_length(a.word) - char_length(b.word)) <= 1")
        .where(F.levenshtein("a.word", "b.word", 1) == 1)
        .select(F.col("a.word").alias("word"), F.col("b.word").alias("near"))
        .distinct()
    )
    return pairs.select(F.explode(F.array(F.struct("word", "near"), F.struct(F.col("near").alias("word"), F.col("word").alias("near")))).alias("pair")).select("pair.*")


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` of all words of seven letters or more that occur at least twice, A-Z lower-cased."""
    upper = "".join(map(chr, range(65, 91)))
    found = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{LEAST_LETTERS},}}"), 0)
    return (
        docs.select(F.explode(found).alias("word"))
        .groupBy(F.translate("word", upper, upper.lower()).alias("word"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= LEAST_TIMES)
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where the chain of forms from each word ends. Forms grow in frequency, so chains are short."""
    found = freeze(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not found.where("moved").isEmpty():
        above = found.select(F.col("word").alias("root"), F.col("root").alias("above"))
        found = freeze(
            found.join(above, "root", "left").select(
                "word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")
            ),
            "roots",
        )
    return found.select("word", "root")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every longer word that occurs at least twice in the texts.

    A word's form is its most frequent near word (of equally frequent ones the first in code-point
    order), if that occurs at least ten times as often; else null. ``root`` follows the forms to the last, ``n_near``
    counts near words. Words are runs of Latin letters, with A-Z lower-cased. Null, empty and wordless texts
    add nothing, repeated rows count each time, and columns besides ``text`` are ignored.
    """
    words = freeze(count_words(docs), "words")
    counts = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"))).alias("best")
    nearest = near_words(words).join(counts, "near").groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    judged = freeze(
        words.join(nearest, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "best.near", (-F.col("best.order")).alias("near_n")
        ),
        "near-words",
    )
    has_form = F.col("near_n") >= DOMINANCE * F.col("n")
    judged = judged.select("word", "n", "n_near", F.when(has_form, F.col("near")).alias("form"), F.when(has_form, F.col("near_n")).alias("form_n"))
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
