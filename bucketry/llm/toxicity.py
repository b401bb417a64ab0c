"""Toxicity: a linear classifier on character n-grams scaled by naive Bayes log-count ratios.

Every n-gram has a ratio: how much likelier it is in toxic than in other texts. The n-grams whose
ratio is furthest from chance become features with the ratio as their value, and logistic
regression weighs them. Counting runs on all tasks; the fit sees a bounded sample of labelled
documents and reads nothing but their texts and labels.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bucketry.llm.batches import ddl, texts, to_batches
from bucketry.llm.shingles import mix
from bucketry.session import freeze
from bucketry.sources.estate import read_table

LENGTHS = (3, 4, 5, 6)
BUCKETS = 1 << 20
FEATURES = 1024
MAX_LABELLED = 12_000
DECISION = 0.7

_PLACES = np.random.default_rng(3).integers(1, 2**63, max(LENGTHS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_COUNTS = pa.schema([("bucket", pa.int64()), ("toxic", pa.int64()), ("other", pa.int64())])
_PRESENT = pa.schema([("label", pa.int64()), ("present", pa.list_(pa.int64()))])
_SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


def ngram_buckets(text: str) -> np.ndarray:
    """The hash bucket of every character n-gram of the lower-cased text, repeats included."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    found = []
    for n in LENGTHS:
        size = len(codes) - n + 1
        if size > 0:
            total = np.full(size, n, np.uint64)
            for k in range(n):
                total += codes[k : k + size] * _PLACES[k]
            found.append(mix(total) % np.uint64(BUCKETS))
    return np.concatenate(found).astype(np.int64) if found else np.empty(0, np.int64)


def _count(batches):
    """In how many toxic and other documents of this task each bucket occurs."""
    counts = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        for label, text in zip(batch.column("label").to_pylist(), texts(batch), strict=True):
            counts[label, np.unique(ngram_buckets(text))] += 1
    seen = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[1, seen]), pa.array(counts[0, seen])], schema=_COUNTS)


class ToxicityModel:
    """``weights`` of hash buckets and a ``bias``; small enough to travel with each task."""

    def __init__(self, buckets: np.ndarray, weights: np.ndarray, bias: float):
        self.buckets, self.weights, self.bias = buckets, weights, bias

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, score`` for every row; the score is the probability that the text is toxic."""
        buckets, weights, bias = self.buckets, self.weights, self.bias

        def rows(batches):
            table = np.zeros(BUCKETS, np.float64)
            table[buckets] = weights
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch), strict=True):
                    found = ngram_buckets(text)
                    found = np.unique(found[table[found] != 0])
                    yield doc_id, float(1 / (1 + np.exp(-np.clip(bias + table[found].sum(), -30, 30))))

        return docs.select("doc_id", "text").mapInArrow(lambda batches: to_batches(rows(batches), _SCORES, 10_000), ddl(_SCORES))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> tuple[np.ndarray, float]:
    """Weights and bias of an L2-penalised logistic regression, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    keep = np.full(x.shape[1], penalty)
    keep[-1] = 1e-6
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w.astype(x.dtype), -30, 30)))
        gradient = x.T @ (p - y).astype(x.dtype) + keep * w
        curvature = (x.T * (p * (1 - p) + 1e-6).astype(x.dtype)) @ x + np.diag(keep)
        step = np.linalg.solve(curvature, gradient)
        w -= step
        if np.abs(step).max() < 1e-3:
            break
    return w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> ToxicityModel:
    """A model from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``; null is no label).

    If there are more labelled documents than ``max_labelled``, about that many are taken, chosen
    by a hash of their id. With labels of one kind only every text gets the same score: the share
    of toxic labels, or 0 without labels.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    share = min(1.0, max_labelled / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 20)) < int(share * (1 << 20)))
    # At most about max_labelled rows of two numbers.
    sample = freeze(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("label", "text"), "labelled")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not other:
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), 30.0 if toxic else -30.0)
    ratio = F.log((F.col("toxic") + 1) / (toxic + 2)) - F.log((F.col("other") + 1) / (other + 2))
    doubt = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("other") + 1))
    chosen = (
        sample.mapInArrow(_count, ddl(_COUNTS))
        .groupBy("bucket")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .select("bucket", ratio.alias("ratio"), (F.abs(ratio) / doubt).alias("weight"))
        .orderBy(F.desc("weight"), "bucket")
        .limit(FEATURES)
        .collect()
    )
    buckets = np.array([r["bucket"] for r in chosen])
    ratios = np.array([r["ratio"] for r in chosen], np.float32)

    def present(batches):
        place = np.full(BUCKETS, -1)
        place[buckets] = np.arange(len(buckets))
        for batch in batches:
            for label, text in zip(batch.column("label").to_pylist(), texts(batch), strict=True):
                at = np.unique(place[ngram_buckets(text)])
                yield label, at[at >= 0].tolist()

    rows = sample.mapInArrow(lambda batches: to_batches(present(batches), _PRESENT), ddl(_PRESENT)).toArrow()
    x = np.zeros((rows.num_rows, len(buckets)), np.float32)
    lists = rows.column("present").combine_chunks()
    x[np.repeat(np.arange(len(x)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()] = 1
    weights, bias = fit_logistic(x * ratios, rows.column("label").to_numpy().astype(np.float32))
    # Toxic texts are rare; half of the log odds of that prior is taken back so that few are missed.
    return ToxicityModel(buckets, weights * ratios, bias + np.log(other / toxic) / 2)


def held_out() -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and decision for every row of the ``documents`` table; a third of the labels is never trained on."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    scored = train_toxicity(docs, labels.where(~held_out())).score(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= DECISION).cast("int").alias("predicted"))
