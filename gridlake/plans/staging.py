"""Incremental staging jobs: the upsert run, its window, backfills and comparisons.

The staging table is stored partitioned by event date. A run reads the
table's high-water mark, stages the raw rows inside the lookback window and
rewrites only the date partitions those rows fall on.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlake.config import LOOKBACK_HOURS
from gridlake.functions.keys import event_key
from gridlake.functions.time import hours_between
from gridlake.operators.incremental import (
    add_kept_rows,
    date_filter,
    incremental_source,
    lookback_cutoff,
    merge_upsert,
    read_mark,
    reprocess_window,
    schema_changes,
    stage_incremental,
    sync_schema,
        touched_dates,
    ts_literal,
    undated_conflicts,
    upsert_partitions,
    without_keys,
)
from gridlake.operators.staging import stage_events
from gridlake.schemas import STAGING_CLUSTER, STAGING_COLUMNS, STAGING_SCHEMA
from gridlake.session import Workspace, collect_instant, materialize
from gridlake.sources.tables import (
    TableFolder,
    read_table,
    write_table,
)
from gridlake.sources.versions import read_current, replace_partitions

PARTITION = ["event_date"]


def create_staging_table(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Store ``rows`` as a staging table at ``path``, partitioned by event date."""
    replace_partitions(rows.select(*STAGING_COLUMNS), path, "event_date", STAGING_CLUSTER)
    return read_current(spark, path, STAGING_SCHEMA)


def run_incremental(spark: SparkSession, raw: DataFrame, target_path: str,
                    lookback_hours: float = LOOKBACK_HOURS) -> dict:
    """One incremental staging run against the table at ``target_path``.

    Reads the high-water mark from the target, stages raw rows at or after
    mark minus the lookback, upserts them by ``event_sk`` and rewrites only
    the touched date partitions. Returns the cutoff and the touched dates.
    """
    target = read_current(spark, target_path, STAGING_SCHEMA)
    source, cutoff = incremental_source(raw, target, lookback_hours)
    summary = upsert_partitions(spark, source, target_path)
    return {"cutoff": cutoff, "dates": summary["dates"]}


def seeded_target(spark: SparkSession, folder: str, ws: Workspace) -> str:
    """The existing staging table of ``folder`` stored as a partitioned table in ``ws``."""
    path = ws.path("staging")
    create_staging_table(spark, TableFolder(spark, folder).staged_readings(), path)
    return path


def stage_readings_incremental(spark: SparkSession, folder: str) -> DataFrame:
    """Incremental run into the existing staging table; returns the whole new table.

    The existing table is read-only here, so the rewritten partitions are
    stored in this run's folder and the others are read where they are.
    """
    tables = TableFolder(spark, folder)
    ws = Workspace(spark, "stage_readings_incremental")
    return stage_over_base(spark, tables.meter_readings(), tables.staged_readings(),
                           ws.path("staging"))


def incremental_result(spark: SparkSession, folder: str) -> DataFrame:
    """The incremental run's new staging table, as one lazy plan (nothing written)."""
    tables = TableFolder(spark, folder)
    return stage_incremental(tables.meter_readings(), tables.staged_readings())


def stage_over_base(spark: SparkSession, raw: DataFrame, base: DataFrame, layer_path: str,
                    lookback_hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Incremental run against a staging table that must not be written (a read-only base).

    Only the touched date partitions are merged and stored under
    ``layer_path``; the new table is those partitions plus the base's other
    partitions, read from the base's own files. Nothing is copied that the
    run does not change.
    """
    base = base.select(*STAGING_COLUMNS)
    source, _ = incremental_source(raw, base, lookback_hours)
    write_table(source, layer_path, PARTITION, STAGING_CLUSTER, dealt=True)
    source = read_table(spark, layer_path, STAGING_SCHEMA)
    dates = touched_dates(source)
    if not dates:
        return base
    dates = add_kept_rows(base, source, dates, layer_path)
    return read_table(spark, layer_path, STAGING_SCHEMA).unionByName(
        base.where(~F.coalesce(date_filter(dates), F.lit(False))))


def staging_high_water_mark(spark: SparkSession, folder: str,
                            lookback_hours: float = LOOKBACK_HOURS) -> DataFrame:
    """The staging table's newest event time (epoch when none) and the reprocessing cutoff."""
    staged = TableFolder(spark, folder).staged_readings()
    epoch = F.timestamp_micros(F.lit(0))
    micros = int(lookback_hours * 3_600_000_000)
    return (staged.agg(F.coalesce(F.max("event_timestamp"), epoch).alias("high_water_mark"))
            .withColumn("cutoff",
                        F.timestamp_micros(F.unix_micros("high_water_mark") - F.lit(micros))))


def reprocess_window_rows(spark: SparkSession, folder: str,
                          lookback_hours: float = LOOKBACK_HOURS) -> DataFrame:
    """The raw readings an incremental run reprocesses, unchanged and with repeats."""
    tables = TableFolder(spark, folder)
    cutoff = lookback_cutoff(read_mark(tables.staged_readings()), lookback_hours)
    return reprocess_window(tables.meter_readings(), cutoff)


def incremental_touched_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Per event date of the run's source rows: rows replaced, inserted, and rows after."""
    tables = TableFolder(spark, folder)
    target = tables.staged_readings().select(*STAGING_COLUMNS)
    source, _ = incremental_source(tables.meter_readings(), target)
    source = materialize(source)
    existing = target.select("event_sk", F.lit(True).alias("_existed")).dropDuplicates(
        ["event_sk"])
    counted = (source.join(existing, ["event_sk"], "left")
               .groupBy("event_date")
               .agg(F.count_if(F.col("_existed").isNotNull()).alias("rows_replaced"),
                    F.count_if(F.col("_existed").isNull()).alias("rows_inserted")))
    dates = [r[0] for r in counted.select("event_date").collect()]
    after = (merge_upsert(target.where(date_filter(dates)), source)
             .groupBy("event_date").agg(F.count(F.lit(1)).alias("rows_after")))
    return counted.join(after, ["event_date"], "left").select(
        "event_date", "rows_replaced", "rows_inserted", "rows_after")


def missed_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows a full build stages but the incremental run skips (before the lookback cutoff)."""
    tables = TableFolder(spark, folder)
    full = stage_events(tables.meter_readings())
    incremental = incremental_result(spark, folder)
    missed = without_keys(full, incremental)
    return missed.select("event_sk", "device_id", "event_timestamp", "ingested_at",
                         hours_between("ingested_at", "event_timestamp").alias("lag_hours"))


def incremental_full_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Keys present on one side only, or different, between incremental and full staging.

    Rows are compared by 96 bits of hashes, so that their columns need not be shuffled. Hashes pass over
    NULLs, so they take in which columns are NULL as well.
    """
    tables = TableFolder(spark, folder)
    inc = incremental_result(spark, folder)
    full = stage_events(tables.meter_readings())
    others = [c for c in STAGING_COLUMNS if c != "event_sk"]
    values = [*others, *[F.col(c).isNull() for c in others]]
    left = inc.select("event_sk", F.col("event_date").alias("l_date"), F.xxhash64(*values).alias("_l"),
                      F.hash(*values).alias("_l2"))
    right = full.select("event_sk", F.col("event_date").alias("r_date"), F.xxhash64(*values).alias("_r"),
                        F.hash(*values).alias("_r2"))
    joined = left.join(right, ["event_sk"], "full_outer")
    side = (F.when(F.col("_r").isNull(), F.lit("incremental_only"))
            .when(F.col("_l").isNull(), F.lit("full_only"))
            .when((F.col("_l") != F.col("_r")) | (F.col("_l2") != F.col("_r2")), F.lit("different")))
    return (joined.select("event_sk", side.alias("side"),
                          F.when(F.col("_l").isNotNull(), F.col("l_date"))
                          .otherwise(F.col("r_date")).alias("event_date"))
            .where(F.col("side").isNotNull()))


def rebuild_dates(spark: SparkSession, raw: DataFrame, target_path: str,
                  first: dt.date, last: dt.date) -> list:
    """Backfill: rebuild the staging partitions of ``first``..``last`` in full from raw.

    The full build is restricted to raw rows whose event date is in range
    before deduplication (a key never changes date), and only those date
    partitions are replaced, in one step. Returns the dates written.
    """
    in_range = F.col("event_date").between(F.lit(first), F.lit(last))
    rebuilt = stage_events(raw.where(
        F.col("timestamp") >= ts_literal(dt.datetime.combine(first, dt.time(), dt.timezone.utc)))
        .where(F.col("timestamp") < ts_literal(
            dt.datetime.combine(last + dt.timedelta(days=1), dt.time(), dt.timezone.utc))))
    rebuilt = materialize(rebuilt.where(in_range))
    dates = [r[0] for r in rebuilt.select("event_date").distinct().collect()]
    replaced = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    rows = rebuilt.select(*STAGING_COLUMNS)
    current = read_current(spark, target_path, STAGING_SCHEMA)
    if undated_conflicts(current, rebuilt):
        rows = rows.unionByName(without_keys(current.where(F.col("event_date").isNull()), rebuilt))
        replaced.append(None)
    replace_partitions(rows, target_path, "event_date", STAGING_CLUSTER, replaced)
    return dates


def rebuild_staging_dates(spark: SparkSession, folder: str,
                          first: dt.date = dt.date(2026, 2, 1),
                          last: dt.date = dt.date(2026, 2, 2)) -> DataFrame:
    """Backfill event dates 2026-02-01..02 of the staging table from raw; other dates kept."""
    ws = Workspace(spark, "rebuild_staging_dates")
    target_path = seeded_target(spark, folder, ws)
    rebuild_dates(spark, TableFolder(spark, folder).meter_readings(), target_path, first, last)
    return read_current(spark, target_path, STAGING_SCHEMA)


def recover_late_arrivals(spark: SparkSession, raw: DataFrame, target_path: str) -> DataFrame:
    """Backfill: merge everything ``raw`` holds into staging, and report what the daily runs had skipped.

    Nothing is deleted. One row per event date with recovered readings: the rows it had before, the readings
    recovered, and the longest time in hours from an event to its first arrival, taken over all
    copies of a recovered reading.
    """
    before = read_current(spark, target_path, STAGING_SCHEMA)  # keeps reading the files of before
    full = upsert_partitions(spark, stage_events(raw), target_path)["source"]
    recovered = materialize(without_keys(full.where(F.col("event_date").isNotNull())
                                         .select("event_sk", "event_date", "event_timestamp"), before))
    arrivals = (raw.select(event_key().alias("event_sk"), "ingested_at")
                .join(recovered.select("event_sk"), ["event_sk"], "left_semi")
                .groupBy("event_sk").agg(F.min("ingested_at").alias("first_arrival")))
    by_date = (recovered.join(arrivals, ["event_sk"]).groupBy("event_date")
               .agg(F.count(F.lit(1)).alias("recovered_readings"),
                    F.max(hours_between("first_arrival", "event_timestamp")).alias("max_lag_hours")))
    staged = before.groupBy("event_date").agg(F.count(F.lit(1)).alias("staged_before"))
    return by_date.join(staged, ["event_date"], "left").select(
        "event_date", F.coalesce("staged_before", F.lit(0)).alias("staged_before"), "recovered_readings", "max_lag_hours")


def run_as_of(spark: SparkSession, folder: str, logical_date: dt.date) -> dict:
    """The run calendar row of ``logical_date``: run id, batch id and the run's clock."""
    runs = TableFolder(spark, folder).run_schedule().where(
        F.col("logical_date") == F.lit(logical_date))
    row = runs.select("run_id", "ingestion_batch_id").first()
    if row is None:
        raise ValueError(f"no run scheduled for {logical_date}")
    return {"run_id": row["run_id"], "batch_id": row["ingestion_batch_id"],
            "as_of": collect_instant(runs, "as_of"), "logical_date": logical_date}


def stored_schema(spark: SparkSession, path: str):
    """The schema the table's files were written with (partition column included)."""
    return read_current(spark, path).schema


def sync_and_stage(spark: SparkSession, raw: DataFrame, target_path: str,
                   lookback_hours: float = LOOKBACK_HOURS) -> dict:
    """Incremental run into a target whose stored schema may be older than the model's.

    Compares the stored and model schemas; when they differ, every stored
    partition is rewritten to the model's columns (added ones NULL, dropped
    ones gone, changed ones cast) before the run upserts its rows.
    """
    changes = schema_changes(stored_schema(spark, target_path), STAGING_SCHEMA)
    if any(changes.values()):
        replace_partitions(sync_schema(read_current(spark, target_path)), target_path, "event_date", STAGING_CLUSTER)
    result = run_incremental(spark, raw, target_path, lookback_hours)
    result["schema_changes"] = changes
    return result
