"""One function per operator, taking ``(spark, data_dir)``.

Each applies its operator to the whole table it is meant for and derives a
compact result (digests, counts, verdicts) from the operator's output.
``data_dir`` holds ``documents.parquet``, ``benchmark.parquet``,
``pages.parquet`` and ``embeddings.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm import byte_encoding
from crashlens.llm.centroid_clustering import cluster_vectors
from crashlens.llm.decontamination import find_benchmark_passages
from crashlens.llm.host_rules import judge_documents
from crashlens.llm.language import LanguageModel, fit_languages, predict_languages
from crashlens.llm.licenses import find_licenses
from crashlens.llm.merge_automaton import encode_documents
from crashlens.llm.repeated_passages import remove_repeats
from crashlens.llm.simhash import near_duplicates
from crashlens.llm.token_counts import count_tokens
from crashlens.llm.token_records import write_token_records
from crashlens.llm.web_archive import PAGE, read_archives, write_archives

#: Texts with more tokens than this don't fit one training sequence.
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 2


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold a benchmark passage, with the passage and how closely they match."""
    return find_benchmark_passages(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that state a license, and which."""
    return find_licenses(documents(spark, data_dir))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web page written to WARC archives and read back, equal payloads stored once."""
    archives = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"))
    records = read_archives(archives, payloads=False)
    page = lambda column: F.replace(column, F.lit(PAGE), F.lit("")).cast("long")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.replace("payload_digest", F.lit("sha256:"), F.lit("")).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )


def is_held_out() -> Column:
    """A third of all documents, chosen by their id, never serves to fit a language model."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def language_model(docs: DataFrame) -> LanguageModel:
    """Piece models of the languages that ``docs`` are labelled with, the held-out ones left aside."""
    return fit_languages(docs.where(~is_held_out()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out of the fit."""
    docs = documents(spark, data_dir)
    predicted = predict_languages(docs, language_model(docs))
    return predicted.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it belongs to."""
    groups = near_duplicates(documents(spark, data_dir), shingle_words=4, max_distance=4)
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def unrepeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat earlier passages, and a digest of the words that stay."""
    kept = remove_repeats(documents(spark, data_dir))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def host_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it and its host pass."""
    return judge_documents(documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one training sequence."""
    counts = count_tokens(documents(spark, data_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded by the merge automaton and decoded again, as digests."""
    return encode_documents(documents(spark, data_dir)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_record_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids written to record files and read back: place, length and checksum."""
    records = write_token_records(documents(spark, data_dir), END_OF_DOCUMENT)
    return records.read().select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def byte_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded as byte-level tokens and decoded again, as digests."""
    encoded = byte_encoding.encode_documents(documents(spark, data_dir))
    return byte_encoding.decode_documents(encoded).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, how far it is from the centroid, and a digest of the centroid."""
    clusters = cluster_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"), dimensions=64)
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return clusters.withColumn("centroid_sha256", F.sha2(centroid, 256)).drop("centroid")
