"""Ingestion jobs: parse delivered lines, reject bad files, land copies, append to raw."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlake.schemas import RAW_COLUMNS, RAW_SCHEMA
from gridlake.session import Workspace
from gridlake.sources import landing
from gridlake.sources.jsonl import parse_json_lines, read_jsonl, write_jsonl
from gridlake.sources.tables import TableFolder


def parse_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landing line parsed against the fixed raw schema, with its validity."""
    parsed = parse_json_lines(TableFolder(spark, folder).landing_lines())
    fields = [F.col(f"record.{c}").alias(c) for c in RAW_COLUMNS if c != "source_file"]
    return parsed.select("source_file", "line_no", "is_valid", *fields)


def rejected_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files the load rejects: total lines, malformed lines, first malformed line."""
    parsed = parse_json_lines(TableFolder(spark, folder).landing_lines())
    return landing.rejected_files(parsed).select(
        "source_file", "total_lines", "bad_lines", "first_bad_line")


def load_landing(spark: SparkSession, lines: DataFrame, ws: Workspace) -> dict:
    """Ingest ``lines`` into the raw table and landing folder of ``ws``."""
    return landing.ingest(spark, lines, ws.path("raw"), ws.path("landing"))


def ingest_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every delivered file whose lines are all valid; returns the rows appended to raw."""
    ws = Workspace(spark, "ingest_landing_files")
    result = load_landing(spark, TableFolder(spark, folder).landing_lines(), ws)
    return result["appended"]


def land_batch_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded file: the landing folder values taken from its batch id, and rows landed."""
    ws = Workspace(spark, "land_batch_partitions")
    load_landing(spark, TableFolder(spark, folder).landing_lines(), ws)
    landed = landing.read_landed(spark, ws.path("landing"))
    return (landed.groupBy("source_file", "ingestion_batch_id", "year", "month")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select("source_file", "ingestion_batch_id", "year", "month", "rows"))


def export_readings_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Write raw readings as JSON lines with explicit nulls, then read them back."""
    ws = Workspace(spark, "export_readings_jsonl")
    path = ws.path("export", "meter_readings")
    write_jsonl(TableFolder(spark, folder).meter_readings().select(*RAW_COLUMNS), path)
    return read_jsonl(spark, path).select(*RAW_SCHEMA.fieldNames())
