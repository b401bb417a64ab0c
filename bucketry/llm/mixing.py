"""Mixing sources to target weights by entropy balancing.

Each source has a target number of words. Among all ways to reach the targets, entropy balancing
picks the document rates that stay closest (in relative entropy, per word) to taking everything
once: a document of source s is taken exp(tilt_s) times. The tilts minimise the convex dual

    sum over documents of size * exp(tilt) - sum over sources of target * tilt

and are found by Newton steps whose gradients Spark sums up. Rates are then rounded into whole
copies: everybody gets the integer part, and a hash of the id picks who gets one copy more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bucketry.session import freeze
from bucketry.sources.estate import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_COPIES = 3
_BINS = 1 << 16
_FILLERS = 1000


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size``.

    Sources in code-point order, null last, get the weights in turn and share the total size by
    them. No target exceeds ``most`` times its source's size; what is cut off is shared again by
    weight. That is a common level per unit of weight: with the sources ordered by the level at
    which they are exhausted, it is the highest one that the remaining sources can share.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(order) - 1) % len(weights) + 1)
    ranked = sizes.withColumn("weight", turn).withColumn("most", F.col("source_size") * F.lit(float(most)))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    earlier = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - earlier("most")) / (F.sum("weight").over(everything) - earlier("weight"))
    return ranked.withColumn("level", level).select(
        "source", "source_size", F.least("most", F.col("weight") * F.max("level").over(everything)).alias("target")
    )


def entropy_balance(targets: DataFrame, sized: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """``targets`` with the rate (``rate``) at which each source's documents are taken.

    Every pass sums size * exp(tilt), which is both gradient and curvature of the dual, over the
    documents of ``sized`` grouped by source and size class, and takes one Newton step. A source
    without words has rate 0.
    """
    cells = freeze(sized.groupBy("source", F.floor(F.log2(F.col("size") + 1)).alias("class")).agg(F.sum("size").alias("words")), "cells")
    tilts = targets.withColumn("tilt", F.lit(0.0))
    while True:
        named = tilts.select(F.col("source").alias("of"), "tilt")
        taken = (
            cells.join(named, F.col("source").eqNullSafe(F.col("of")))
            .groupBy("of")
            .agg(F.sum(F.col("words") * F.exp("tilt")).alias("taken"))
        )
        step = F.when(F.col("taken") > 0, F.col("target") / F.col("taken") - 1).otherwise(0.0)
        tilts = freeze(
            tilts.join(taken, F.col("source").eqNullSafe(F.col("of"))).select(
                *targets.columns, (F.col("tilt") + step).alias("tilt"), F.abs(step).alias("step")
            ),
            "tilts",
        )
        if tilts.where(F.col("step") > tolerance).isEmpty():
            return tilts.select(*targets.columns, F.when(F.col("source_size") > 0, F.exp("tilt")).otherwise(0.0).alias("rate"))
        tilts = tilts.drop("step")


def _order() -> Column:
    """The place of a document in the deal: a hash of its id, different for every id, or of its text if it has none."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))


def round_to_copies(sized: DataFrame, rates: DataFrame) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and the whole number of ``copies`` of each document.

    A source needs ``target`` minus the integer part of its rate for everybody in extra copies.
    Documents are dealt into bins by their ``order``; whole bins get an extra copy while they
    fit. The documents that follow, up to about 1000, then fill the gap one by one, each if it
    still fits, so a source misses its target by less than its shortest documents.
    """
    plan = rates.select(
        F.col("source").alias("of"),
        "source_size",
        "target",
        F.least(F.floor(F.col("rate") + 1e-6), F.lit(MAX_COPIES)).alias("base"),
    ).withColumn("extra", F.greatest(F.round("target") - F.col("base") * F.col("source_size"), F.lit(0)))
    binned = sized.withColumn("bin", F.pmod("order", F.lit(_BINS)))
    upto = Window.partitionBy("source").orderBy("bin")
    bins = (
        binned.groupBy("source", "bin")
        .agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        .select("source", "bin", F.sum("words").over(upto).alias("words"), F.sum("docs").over(upto).alias("docs"))
    )
    edge = (
        bins.join(plan, F.col("source").eqNullSafe(F.col("of")))
        .groupBy("of")
        .agg(
            F.max(F.when(F.col("words") <= F.col("extra"), F.struct("bin", "words", "docs"))).alias("full"),
            F.collect_list(F.struct("bin", "docs")).alias("later"),
        )
        .select(
            "of",
            F.coalesce("full.bin", F.lit(-1)).alias("full_bin"),
            F.coalesce("full.words", F.lit(0)).alias("full_words"),
            F.expr(
                "array_min(transform(filter(later, b -> b.docs >= coalesce(full.docs, 0) + "
                f"{_FILLERS}), b -> b.bin))"
            ).alias("last_bin"),
        )
    )
    plan = freeze(
        plan.join(edge.withColumnRenamed("of", "edge_of"), F.col("of").eqNullSafe(F.col("edge_of")))
        .withColumn("last_bin", F.coalesce("last_bin", F.lit(_BINS)))
        .drop("edge_of"),
        "plan",
    )
    placed = binned.join(plan, F.col("source").eqNullSafe(F.col("of")))
    fillers = (
        placed.where("bin > full_bin and bin <= last_bin and size > 0")
        .groupBy("of")
        .agg(
            F.slice(F.array_sort(F.collect_list(F.struct("order", "size"))), 1, 2 * _FILLERS).alias("next"),
            F.first(F.col("extra") - F.col("full_words")).cast("bigint").alias("gap"),
        )
        .select(
            F.expr(
                "explode(aggregate(next, struct(gap as gap, cast(array() as array<bigint>) as ids), "
                "(a, d) -> if(d.size <= a.gap, struct(a.gap - d.size as gap, array_append(a.ids, d.order) as ids), a)).ids)"
            ).alias("filler")
        )
        .distinct()
    )
    more = (F.col("bin") <= F.col("full_bin")) | F.col("filler").isNotNull()
    return placed.join(fillers, F.col("order") == F.col("filler"), "left").select(
        *sized.columns, "source_size", "target", (F.col("base") + F.when(more & (F.col("extra") > 0), 1).otherwise(0)).alias("copies")
    )


def _deal(docs: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """What ``mix_sources`` returns, with the ``order`` of each document."""
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("bigint")
    sized = freeze(docs.select("doc_id", "source", size.alias("size"), _order().alias("order")), "sizes")
    targets = freeze(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "targets")
    return round_to_copies(sized, entropy_balance(targets, sized))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies`` for every document.

    ``size`` counts blank-separated words (null text: 0). No document is taken more than three
    times, and the same documents always give the same mix. A null source is a source of its own.
    Documents without words get the copies of their source and add nothing. Repeated rows of one
    document are dealt alike, and so are equal texts without a ``doc_id``.
    """
    return _deal(docs, weights).drop("order")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of every row of the ``documents`` table."""
    mixed = mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def mixing_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: the mix itself, each document repeated as often as it is taken."""
    named = docs.select(F.struct("*").alias("row"), "doc_id", "source", _order().alias("order"))
    copies = _deal(docs, WEIGHTS).where("copies > 0").select(
        F.col("doc_id").alias("taken_id"), F.col("source").alias("of"), F.col("order").alias("taken_order"), "copies"
    )
    same = F.col("doc_id").eqNullSafe(F.col("taken_id")) & F.col("source").eqNullSafe(F.col("of")) & (F.col("order") == F.col("taken_order"))
    repeated = named.join(copies.distinct(), same)
    return repeated.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("row.*")
