"""Loading delivered batch files: validate per file, land a replayable copy, append to raw.

A delivered file is all or nothing: one malformed line rejects the whole
file. Validity is decided by one aggregation per file over the parsed
lines, never by pulling a file into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window, functions as F
from pyspark.sql import types as T

from gridlake.config import BATCH_FILE_PREFIX
from gridlake.functions.time import batch_id_from_file, utc_date
from gridlake.schemas import RAW_COLUMNS, RAW_SCHEMA
from gridlake.session import materialize
from gridlake.sources.jsonl import parse_json_lines
from gridlake.sources.tables import lay_out

LANDED_SCHEMA = ("line string, year string, month string, "
                 "ingestion_batch_id string, source_file string")


def file_validity(parsed: DataFrame) -> DataFrame:
    """Per delivered file: line counts and where its first malformed line is.

    Repeated deliveries of a line (same file and line number) count once.
    """
    lines = parsed.select("source_file", "line_no", "is_valid")
    per_line = lines.groupBy("source_file", "line_no").agg(F.bool_and("is_valid").alias("ok"))
    return (per_line.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("total_lines"),
                 F.count_if(~F.col("ok")).alias("bad_lines"),
                 F.min(F.when(~F.col("ok"), F.col("line_no"))).alias("first_bad_line")))


def rejected_files(parsed: DataFrame) -> DataFrame:
    """Files holding at least one malformed line, with counts and the first bad line number."""
    return file_validity(parsed).where(F.col("bad_lines") > 0)


def loaded_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines of files whose every line is valid (all deliveries kept)."""
    bad = rejected_files(parsed).select("source_file")
    return parsed.join(bad, ["source_file"], "left_anti")


def loaded_rows(parsed: DataFrame) -> DataFrame:
    """The raw rows of the accepted files, as parsed; nothing is deduplicated or cleaned."""
    return loaded_lines(parsed).select(*[F.col(f"record.{c}").alias(c) for c in RAW_COLUMNS])


def landing_layout(source_file_col: str = "source_file", prefix: str = BATCH_FILE_PREFIX):
    """Landing folder columns derived from the batch id in the file name, not event times."""
    batch = batch_id_from_file(source_file_col, prefix)
    return [F.substring(batch, 1, 4).alias("year"), F.substring(batch, 5, 2).alias("month"),
            batch.alias("ingestion_batch_id")]


def land_files(lines: DataFrame, landing_root: str, prefix: str = BATCH_FILE_PREFIX) -> None:
    """Keep a replayable copy of each delivered file's lines under year/month/batch/file folders.

    Each file is its own partition folder and the write replaces only the
    folders it has rows for, so landing a file again replaces its earlier
    copy and leaves every other file alone. A repeated delivery of a line
    within one call is landed once.
    """
    once = lines.dropDuplicates(["source_file", "line_no"])
    out = once.select("line", "line_no", "source_file", *landing_layout("source_file", prefix))
    keys = ["year", "month", "ingestion_batch_id", "source_file", "line_no"]
    # Range-partitioned on the folder keys and line number: each task writes one
    # contiguous stretch of lines, so a file's copy is a few parts in line order.
    (out.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .drop("line_no")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month", "ingestion_batch_id", "source_file")
        .text(landing_root))


def read_landed(spark: SparkSession, landing_root: str) -> DataFrame:
    """The landed lines, byte for byte, with their folder values as text (ids keep their leading zeros)."""
    return spark.read.schema(LANDED_SCHEMA).option("lineSep", "\n").text(landing_root)


def read_deliveries(spark: SparkSession, folder: str, names: str = "*.jsonl") -> DataFrame:
    """Lines of the delivered files under ``folder`` whose names match: ``source_file``, ``line_no``, ``line``.

    Lines end at newlines only. Their numbers come from their place in the part of the file that a task
    reads and from the line counts of the parts before it, so that no file has to fit one task. Files of one name
    in different subfolders are deliveries of their own.
    """
    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", names).text(folder)
             .select(F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_block_start").alias("_start"),
                     F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line")))
    part = Window.partitionBy("_path", "_start")
    before = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy("_path", "_start").agg(F.count(F.lit(1)).alias("_lines")).withColumn(
        "_before", F.coalesce(F.sum("_lines").over(before), F.lit(0))).drop("_lines")
    numbered = lines.withColumn("_at", F.row_number().over(part.orderBy("_row")))
    return numbered.join(counts, ["_path", "_start"]).select(
        F.url_decode(F.regexp_extract("_path", "[^/]+$", 0)).alias("source_file"),
        (F.col("_before") + F.col("_at")).alias("line_no"), "line")


def append_raw(rows: DataFrame, raw_path: str) -> int:
    """Append rows to the raw table, partitioned by UTC event date and clustered by building,
    device and status. Duplicates are kept: raw is the faithful record of what arrived.

    Returns the number of rows appended, counted by the write itself.
    """
    appended = Observation("raw_append")
    out = rows.select(*RAW_COLUMNS, utc_date("timestamp").alias("event_date"))
    laid_out = lay_out(out, ["event_date"], ["building_id", "device_id", "status"])
    (laid_out.observe(appended, F.count(F.lit(1)).alias("rows"))
        .write.mode("append").partitionBy("event_date").parquet(raw_path))
    return int(appended.get["rows"])


RAW_TABLE_SCHEMA = T.StructType(RAW_SCHEMA.fields + [T.StructField("event_date", T.DateType())])


def read_raw(spark: SparkSession, raw_path: str) -> DataFrame:
    """Rows appended by ``append_raw``, in the raw column order."""
    return spark.read.schema(RAW_TABLE_SCHEMA).parquet(raw_path).select(*RAW_COLUMNS)


def ingest(spark: SparkSession, lines: DataFrame, raw_path: str, landing_root: str,
           prefix: str = BATCH_FILE_PREFIX) -> dict:
    """Load delivered lines: parse once, reject bad files whole, land copies, append to raw.

    The parsed lines are checkpointed once so validation, landing and the
    append share one parse. Returns the loaded rows, the rejection report
    and the number of rows appended.
    """
    parsed = materialize(parse_json_lines(lines))
    rejected = materialize(rejected_files(parsed))
    accepted = parsed.join(rejected.select("source_file"), ["source_file"], "left_anti")
    land_files(accepted.select("source_file", "line_no", "line"), landing_root, prefix)
    rows = accepted.select(*[F.col(f"record.{c}").alias(c) for c in RAW_COLUMNS])
    count = append_raw(rows, raw_path)
    appended = read_raw(spark, raw_path)
    return {"rows": rows, "rejected": rejected, "appended": appended, "count": count}
