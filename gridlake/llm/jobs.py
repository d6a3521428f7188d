"""Corpus jobs: each applies one operator to a whole table of a folder.

Every job takes ``(spark, folder)``, reads ``<folder>/<table>.parquet`` and returns a DataFrame.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import (
    archive,
    byte_pairs,
    contamination,
    filters,
    markov,
    phrases,
    pieces,
    quality,
    search,
    secrets,
    simhash,
    suffixes,
    urls,
)
from gridlake.session import shared_root

#: Host, start of the path, and what becomes of matching pages.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages that documents contain, reworded ones included."""
    return contamination.leaked_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document, and whether line-first cleaning keeps it."""
    return quality.clean_lines(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "lost_share")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Varied but lossless subword ids of every document."""
    return pieces.encode_documents(_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of credentials and random-looking keys in every document."""
    return secrets.scan_secrets(_table(spark, folder, "documents")).drop("redacted")


def documents_without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occurred earlier."""
    return suffixes.remove_repeated_strings(_table(spark, folder, "documents")).select(
        "doc_id", F.col("n_units").alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 50 words that an earlier document has."""
    return phrases.remove_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", "kept_sha256")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, folder, "documents")).drop("text_hash")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow each page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document, trained on nine tenths of them."""
    return markov.score_texts(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC records, read the archive back and describe its rebuilt records."""
    place = f"{shared_root(spark)}/gridlake/archive-{uuid.uuid4().hex}"
    archive.write_archive(*archive.capture_records(_table(spark, folder, "pages")), place)
    return archive.read_archive(spark, place).select(
        F.col("record_id").cast("bigint").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"), F.sha2("record", 256).alias("record_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove, alone and after each other, in every order and language."""
    failed = filters.failed_filters(_table(spark, folder, "documents"), stored=True)
    return filters.audit_filters(failed, _table(spark, folder, "labels"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""
    return search.best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level BPE ids of every document, and what they decode to, as digests."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return byte_pairs.decode_ids(byte_pairs.encode_texts(docs, stored=True)).select(
        "doc_id", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
