"""Streaming jobs over raw readings and landing files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window, functions as F
from pyspark.sql import types as T

from gridlake.functions.keys import event_key
from gridlake.functions.time import utc_date
from gridlake.operators import history as history_ops
from gridlake.operators import rollups
from gridlake.operators.incremental import date_filter
from gridlake.operators.staging import (
    DEDUP_KEYS,
    DEDUP_ORDER,
    clean_readings,
    dedup_latest,
    first_per_key,
    stage_events,
)
from gridlake.plans.history import HistoryStore, create_history
from gridlake.plans.history import snapshot as history_snapshot
from gridlake.plans.replay import StagingReplay
from gridlake.plans.staging import create_staging_table
from gridlake.schemas import (
    HOURLY_SCHEMA,
    LANDING_SCHEMA,
    RAW_COLUMNS,
    RAW_SCHEMA,
    STAGING_SCHEMA,
)
from gridlake.session import Workspace, collect_instant, materialize
from gridlake.sources import landing
from gridlake.sources.landing import RAW_TABLE_SCHEMA
from gridlake.sources.tables import TableFolder, path_exists
from gridlake.sources.versions import read_current, replace_partitions
from gridlake.streaming.sources import Arrivals, run_available, stream_parquet

LATEST_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()), T.StructField("building_id", T.StringType()),
    T.StructField("status_normalized", T.StringType()),
    T.StructField("event_timestamp", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()), T.StructField("event_sk", T.StringType()),
])


def _dates_of(df: DataFrame) -> list:
    return [r[0] for r in df.select("event_date").distinct().collect()]


def keep_first_arrival(spark: SparkSession, batch: DataFrame, state_path: str) -> None:
    """Fold a micro-batch into the table of first arrivals (earliest ``ingested_at`` per key).

    Only the event dates the batch touches are read and rewritten; a key's
    date never changes because the key holds the event time.
    """
    rows = batch.select(*RAW_COLUMNS, utc_date("timestamp").alias("event_date"))
    rows = materialize(rows)
    dates = _dates_of(rows)
    if not dates:
        return
    existing = read_current(spark, state_path, RAW_TABLE_SCHEMA).where(date_filter(dates))
    first = first_per_key(existing.unionByName(rows), DEDUP_KEYS, [F.col("ingested_at").asc_nulls_last()])
    replace_partitions(first, state_path, "event_date", ["building_id", "device_id"], dealt=True)


def first_arrival_stream(spark: SparkSession, raw_path: str, ws: Workspace) -> DataFrame:
    """Stream raw files under ``raw_path`` into the first-arrival table of ``ws``.

    Rerunning with the same ``ws`` resumes: seen keys live in the table and
    delivered files in the stream checkpoint.
    """
    state_path = ws.path("first_arrivals")
    stream = stream_parquet(spark, raw_path, RAW_SCHEMA)
    run_available(stream, lambda df, _id: keep_first_arrival(spark, df, state_path),
                  ws.path("_checkpoint"))
    return read_current(spark, state_path, RAW_TABLE_SCHEMA).select(*RAW_COLUMNS)


def stream_first_arrival_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming deduplication keeping each reading's first arrival; returns the kept rows."""
    ws = Workspace(spark, "stream_first_arrival_dedup")
    return first_arrival_stream(spark, TableFolder(spark, folder).path("meter_readings"), ws)


def update_hourly(spark: SparkSession, batch: DataFrame, state_path: str,
                  hourly_path: str) -> None:
    """Fold a micro-batch into the latest-copy table, then recompute the touched hourly dates.

    A later copy of a reading replaces the earlier one (latest arrival wins,
    as in staging); the hourly rows of every touched date are recomputed
    from the corrected readings, and dates left without valid energy are
    emptied.
    """
    rows = materialize(batch.select(*RAW_COLUMNS, utc_date("timestamp").alias("event_date")))
    dates = _dates_of(rows)
    if not dates:
        return
    existing = read_current(spark, state_path, RAW_TABLE_SCHEMA).where(date_filter(dates))
    latest = dedup_latest(existing.unionByName(rows), DEDUP_KEYS, DEDUP_ORDER)
    replace_partitions(latest, state_path, "event_date", ["building_id", "device_id"], dealt=True)
    # A stop here repeats the micro-batch, which finds its rows stored and works out the same hours.
    latest = read_current(spark, state_path, RAW_TABLE_SCHEMA).where(date_filter(dates))
    hourly = rollups.device_hourly_energy(clean_readings(latest)).select(*HOURLY_SCHEMA.fieldNames())
    replace_partitions(hourly, hourly_path, "event_date", ["building_id", "device_id"], dates)


def hourly_stream(spark: SparkSession, raw_path: str, ws: Workspace) -> DataFrame:
    """Stream raw files under ``raw_path`` into the hourly table of ``ws``.

    Rerunning with the same ``ws`` resumes from the stored readings and hours.
    """
    state_path, hourly_path = ws.path("latest_readings"), ws.path("device_hourly_energy")
    stream = stream_parquet(spark, raw_path, RAW_SCHEMA)
    run_available(stream, lambda df, _id: update_hourly(spark, df, state_path, hourly_path),
                  ws.path("_checkpoint"))
    return read_current(spark, hourly_path, HOURLY_SCHEMA)


def stream_hourly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Device hourly energy maintained from the raw stream, corrected by later copies."""
    ws = Workspace(spark, "stream_hourly_energy")
    return hourly_stream(spark, TableFolder(spark, folder).path("meter_readings"), ws)


def _without_older_copies(spark: SparkSession, rows: DataFrame, target_path: str) -> DataFrame:
    """Raw rows except those whose reading is already staged from a later arrival."""
    staged = read_current(spark, target_path, STAGING_SCHEMA).select(
        F.col("event_sk").alias("_staged"), F.col("ingested_at").alias("_arrived"))
    keyed = rows.withColumn("_key", event_key())
    return keyed.join(staged, (F.col("_key") == F.col("_staged")) & (F.col("_arrived") > F.col("ingested_at")),
                      "left_anti").drop("_key")


def _batch_ids(rows: DataFrame) -> list:
    """Distinct ingestion batch ids in ascending order, a missing one first."""
    return sorted((r[0] for r in rows.select("ingestion_batch_id").distinct().collect()), key=lambda i: i or "")


def stage_arrivals(spark: SparkSession, arrivals: Arrivals, replay: StagingReplay) -> None:
    """Apply all that has arrived as one staging run per ingestion batch id, in ascending order.

    A run is recorded with the last part it covers. After a stop, finished runs are
    skipped; rows that arrive later for a batch already applied make a further run, which leaves
    newer copies of a reading in place.
    """
    rows, newest = arrivals.pending()
    if rows is None:
        return
    applied: dict[str, int] = {}
    for key in replay.log.completed():
        batch_id, _, part = key.rpartition("@")
        applied[batch_id] = max(applied.get(batch_id, -1), int(part))
    for batch_id in _batch_ids(rows):
        name = batch_id or "none"
        part = rows.where(F.col("ingestion_batch_id").eqNullSafe(F.lit(batch_id))
                          & (F.col("_part") > applied.get(name, -1))).drop("_part")
        if name in applied:
            part = _without_older_copies(spark, part, replay.target_path)
        replay.apply({"run_key": f"{name}@{newest}", "rows": part})
    arrivals.finish(newest)


def stage_stream(spark: SparkSession, raw_path: str, ws: Workspace, files_per_trigger: int = 64) -> DataFrame:
    """Stream raw files under ``raw_path`` into the staging table of ``ws``.

    Rerunning with the same ``ws`` resumes: the stream checkpoint skips
    delivered files and the run log skips completed runs.
    """
    target_path = ws.path("staging")
    if not path_exists(spark, target_path):
        create_staging_table(spark, spark.createDataFrame([], STAGING_SCHEMA), target_path)
    replay = StagingReplay(spark, target_path, ws.path("_runs"), lambda run: run["rows"])
    arrivals = Arrivals(spark, ws, RAW_SCHEMA)
    arrivals.collect(stream_parquet(spark, raw_path, RAW_SCHEMA, files_per_trigger))
    stage_arrivals(spark, arrivals, replay)
    return read_current(spark, target_path, STAGING_SCHEMA)


def stream_stage_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings streamed into an initially empty staging table, one batch id at a time."""
    ws = Workspace(spark, "stream_stage_upsert")
    return stage_stream(spark, TableFolder(spark, folder).path("meter_readings"), ws)


def ingest_stream(spark: SparkSession, lines_path: str, ws: Workspace, files_per_trigger: int = 64) -> DataFrame:
    """Stream delivered-line files under ``lines_path`` into raw rows under ``ws``.

    All lines that have arrived are validated and loaded together, so a bad line
    rejects its whole delivered file wherever the stream cut it. Each load has a folder of
    its own and counts only once it is recorded: a load repeated after a
    stop neither loses nor doubles a delivery.
    """
    arrivals = Arrivals(spark, ws, LANDING_SCHEMA)
    arrivals.collect(stream_parquet(spark, lines_path, LANDING_SCHEMA, files_per_trigger))
    lines, newest = arrivals.pending()
    if lines is not None:
        attempt = Workspace(spark, f"load-{newest}", root=ws.path("raw"))
        landing.ingest(spark, lines.drop("_part"), attempt.root, ws.path("landing"))
        arrivals.finish(newest, attempt.root.rpartition("/")[2])
    stored = [landing.read_raw(spark, ws.path("raw", k)) for k in sorted(arrivals.results())]
    return reduce(DataFrame.unionByName, stored, spark.createDataFrame([], RAW_SCHEMA))


def stream_ingest_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered landing files ingested as they appear; returns the rows appended to raw."""
    ws = Workspace(spark, "stream_ingest_landing")
    return ingest_stream(spark, TableFolder(spark, folder).path("landing_lines"), ws)


def snapshot_arrivals(spark: SparkSession, rows: DataFrame, store: HistoryStore,
                      latest_path: str) -> None:
    """Merge device statuses into the history, one ingestion batch of the arrived rows at a time.

    Each ingestion batch is staged, folded into the latest reading per device
    seen so far (a device-sized table), and that latest status is merged into
    the history at the batch's newest arrival time. Batches that arrived
    before the history's newest version are already reflected and are only
    folded into the latest-status table.
    """
    for batch_id in _batch_ids(rows):
        part = rows.where(F.col("ingestion_batch_id").eqNullSafe(F.lit(batch_id)))
        staged = stage_events(part).select(
            "device_id", "building_id", "status_normalized", "event_timestamp",
            "ingested_at", "event_sk")
        seen = read_current(spark, latest_path, LATEST_SCHEMA)
        latest = history_ops.latest_readings(seen.unionByName(staged)).withColumn("part", F.lit(0))
        replace_partitions(latest, latest_path, "part")  # one partition: the table changes as a whole
        latest = read_current(spark, latest_path, LATEST_SCHEMA)
        as_of = collect_instant(part.agg(F.max("ingested_at").alias("t")), "t")
        newest = store.newest_valid_from()
        if as_of is None or (newest is not None and as_of < newest):
            continue
        current = latest.where(F.col("device_id").isNotNull()).select(
            "device_id", "building_id", "status_normalized",
            F.col("event_timestamp").alias("observed_at"))
        history_snapshot(store, current, as_of)


def stream_status_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Status changes merged into the type-2 history as raw readings arrive and are staged.

    Starts from the existing history; every arrival batch newer than its
    newest version adds the changed statuses at that batch's arrival time.
    """
    tables = TableFolder(spark, folder)
    ws = Workspace(spark, "stream_status_snapshot")
    store = HistoryStore(spark, ws.path("status_history"))
    create_history(spark, store, tables.status_history())
    return status_stream(spark, tables.path("meter_readings"), ws, store)


def status_stream(spark: SparkSession, raw_path: str, ws: Workspace, store: HistoryStore,
                  files_per_trigger: int = 64) -> DataFrame:
    """Stream raw files under ``raw_path`` into the status history of ``store``."""
    arrivals = Arrivals(spark, ws, RAW_SCHEMA)
    arrivals.collect(stream_parquet(spark, raw_path, RAW_SCHEMA, files_per_trigger))
    rows, newest = arrivals.pending()
    if rows is not None:
        snapshot_arrivals(spark, rows.drop("_part"), store, ws.path("latest_status"))
        arrivals.finish(newest)
    return store.read()


def late_row_drops(raw: DataFrame, delay_hours: float = 48) -> DataFrame:
    """Raw rows an event-time stream with a ``delay_hours`` watermark would drop as too late.

    The stream is raw in arrival order, one micro-batch per arrival time.
    The watermark before a micro-batch is the newest event time of all
    earlier micro-batches minus the delay. Raw is reduced to one row per
    arrival time with its newest event time; the running maximum is taken
    in two levels, over a one-row-per-day calendar of arrival days and
    inside each day, so no step sees more than one day of arrivals or one
    row per day. Rows are then compared with their own batch's watermark.
    """
    per_arrival = (raw.groupBy("ingested_at").agg(F.max("timestamp").alias("_newest"))
                   .withColumn("_day", utc_date("ingested_at")))
    per_day = per_arrival.groupBy("_day").agg(F.max("_newest").alias("_day_newest"))
    earlier_days = Window.orderBy(F.col("_day").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    carried = per_day.select(F.col("_day").alias("_carried_day"),
                             F.max("_day_newest").over(earlier_days).alias("_before"))
    in_day = (Window.partitionBy("_day").orderBy(F.col("ingested_at").asc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    micros = int(delay_hours * 3_600_000_000)
    newest_before = F.greatest(F.col("_before"), F.max("_newest").over(in_day))
    marks = (per_arrival.join(carried, F.col("_day").eqNullSafe(F.col("_carried_day")), "left")
             .select(F.col("ingested_at").alias("_arrival"),
                     F.timestamp_micros(F.unix_micros(newest_before) - F.lit(micros))
                     .alias("_watermark")))
    joined = raw.join(marks, F.col("ingested_at").eqNullSafe(F.col("_arrival")), "inner")
    return (joined.where(F.col("timestamp") < F.col("_watermark"))
            .select(*RAW_COLUMNS))


def stream_late_row_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings a two-day event-time watermark would drop, in arrival order."""
    return late_row_drops(TableFolder(spark, folder).meter_readings())
