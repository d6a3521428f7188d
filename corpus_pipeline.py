"""Prepare documents for training: clean, deduplicate, decontaminate, redact, encode.

Each stage takes ``(spark, docs, folder)``. What it returns is stored as Parquet in the
shared folder and read back as the next stage's documents, so a lost executor never
costs more than the stage it was lost in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlake.llm import contamination, pieces, quality, secrets, simhash
from gridlake.llm.storage import store


def clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove failing lines, and documents that fail as a whole.

    Other columns travel in one struct, so none can clash with those of the cleaning.
    """
    others = F.struct(*(docs[c] for c in docs.columns if c != "text"))
    kept = quality.clean_lines(docs.select(others.alias("others"), "text")).where("kept")
    new = {"text": F.col("clean_text"), "n_chars": F.length("clean_text").cast("bigint")}
    return kept.select(*(new.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns))


def deduplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove documents that contain benchmark passages."""
    return contamination.drop_leaking(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def redact(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials and random-looking keys in the text."""
    return secrets.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Subword ids of every document."""
    return pieces.encode_documents(docs)


STAGES = [
    ("quality rules", clean),
    ("near-duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("secret scan", redact),
    ("subword encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, folder))
    return docs
