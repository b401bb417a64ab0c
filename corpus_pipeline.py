"""From raw documents to packed training sequences, in five stages.

Each stage works on everything that the one before it kept. Its result is written as Parquet
under the session's checkpoint folder and read again, so a lost executor costs no more than the
stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bucketry.llm.exact_dedup import exact_dedup_stage
from bucketry.llm.mixing import mixing_stage
from bucketry.llm.near_dedup import near_dedup_stage
from bucketry.llm.packing import packing_stage
from bucketry.llm.quality import quality_stage
from bucketry.session import freeze
from bucketry.sources.estate import read_table

STAGES = [
    ("quality rules", quality_stage),
    ("exact dedup", exact_dedup_stage),
    ("near dedup", near_dedup_stage),
    ("source mix", mixing_stage),
    ("packing", packing_stage),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences of the ``documents`` table below ``data_dir``; ``labels`` teaches the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = freeze(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
