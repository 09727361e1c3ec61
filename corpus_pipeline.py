"""From raw documents to packed training sequences: quality, near-copies, shared passages, benchmark items, packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import jobs
from kestrel.session import scratch_path
from kestrel.sources import files

STAGES = [
    ("quality", jobs.keep_good),
    ("near_duplicates", jobs.keep_one_of_similar),
    ("shared_passages", jobs.cut_shared_passages),
    ("benchmark_leaks", jobs.keep_clean),
    ("packing", jobs.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again by the next stage."""
    docs = files.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
