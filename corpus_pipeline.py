"""From raw documents to shards ready for training.

Each stage reads what its predecessor kept and returns documents with the
same columns; the last adds shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quadro.llm import jobs
from quadro.sources.scratch import save

STAGES = [
    ("quality", jobs.keep_good),
    ("near_duplicates", jobs.drop_near_duplicates),
    ("decontamination", jobs.drop_benchmark_leaks),
    ("mixing", jobs.mix_to_weights),
    ("sharding", jobs.cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents in `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name)
    return docs
