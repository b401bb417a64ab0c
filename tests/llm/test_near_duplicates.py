"""Near duplicates against the comparison of all pairs, on small made-up documents."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from bucketry.llm import near_dedup
from bucketry.llm.shingles import shingle_set


def chain(length, step, texts, seed):
    """Texts that each share all but ``step`` of their words with the next one."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(length + step * texts)]
    return [" ".join(words[k * step : k * step + length]) for k in range(texts)]


def expected(documents, similarity=0.8):
    sets = {k: set(shingle_set(text or "").tolist()) for k, text in documents}
    links, root = dict.fromkeys(sets, 0), {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and both >= similarity * len(sets[a] | sets[b]):
            links[a] += 1
            links[b] += 1
            low, high = sorted((root[a], root[b]))
            root = {k: low if r == high else r for k, r in root.items()}
    return {k: (root[k], links[k]) for k in sets}


@pytest.mark.parametrize("block", [1024, 16])
def test_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK_DOCS", block)
    texts = [*chain(120, 5, 40, 1), *chain(120, 40, 40, 2), *chain(200, 1, 40, 3), None, "", "one", "one", "  \n "]
    texts += [texts[3], texts[3].upper(), texts[50]]
    documents = list(enumerate(texts))
    found = near_dedup.near_duplicates(spark.createDataFrame(documents, "doc_id bigint, text string"), recall=0.9999)
    assert {r.doc_id: (r.class_id, r.links) for r in found.collect()} == expected(documents)


def test_comparisons_grow_with_the_pairs_that_share_a_bucket(spark):
    """A long chain in which every node shares one bucket with the next and another with the one before."""
    nodes = 20_000
    chained = spark.range(nodes).select(
        F.lit(0).alias("cluster"), F.col("id").alias("node"), F.lit(1).alias("copies"), F.lit(100).alias("size"),
        F.array((F.col("id") / 2).cast("bigint"), ((F.col("id") + 1) / 2).cast("bigint")).alias("bands"),
    )
    groups = near_dedup.comparison_groups(chained).groupBy("band", "hash").agg(F.count("*").alias("n"), F.max("blocks").alias("blocks"))
    assert groups.agg(F.sum(F.col("n") * F.col("n"))).first()[0] <= 4 * nodes
    assert groups.where("blocks > 1").isEmpty()
