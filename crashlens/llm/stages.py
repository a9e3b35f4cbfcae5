"""Corpus preparation steps: each takes documents and returns those that go on.

Every step takes ``(spark, docs, data_dir)``, where ``docs`` has the columns of
the documents table and ``data_dir`` holds the benchmark table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.decontamination import drop_contaminated
from crashlens.llm.language import keep_identified
from crashlens.llm.merge_automaton import encode_documents
from crashlens.llm.queries import language_model
from crashlens.llm.repeated_passages import replace_repeated
from crashlens.llm.simhash import keep_one_of_each


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language for certain."""
    return keep_identified(docs, language_model(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id."""
    return keep_one_of_each(docs, shingle_words=4, max_distance=4)


def unrepeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages out of documents that repeat earlier ones; other documents keep their text as it is."""
    # A document's length follows its text.
    return replace_repeated(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, their number, and a digest of what they decode to."""
    return encode_documents(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.sha2("decoded", 256).alias("decoded_sha256")
    )
