"""Prepare a document corpus for training, stage by stage.

Each stage's result is written as Parquet and read again before the next one
starts, so a lost executor or a stopped run costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.llm import stages
from crashlens.sources.sinks import written

STAGES = [
    ("language", stages.known_languages),
    ("near_duplicates", stages.distinct_documents),
    ("repeated_passages", stages.unrepeated_passages),
    ("decontamination", stages.uncontaminated_documents),
    ("tokens", stages.encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name)
    return docs
