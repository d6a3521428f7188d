"""Profiles of the raw feed: arrival lag, clock drift, time-shifted ids, file copies, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridlake.config import LOOKBACK_HOURS
from gridlake.functions.status import normalize_status
from gridlake.functions.time import MICROS_PER_HOUR, batch_id_to_timestamp, hours_between
from gridlake.schemas import RAW_COLUMNS

READINGS_PER_TASK = 500_000


def status_spellings(raw: DataFrame) -> DataFrame:
    """Each distinct raw status (NULL included) with its normalized value and reading count."""
    return (raw.groupBy("status").agg(F.count(F.lit(1)).alias("readings"))
            .select("status", normalize_status("status").alias("status_normalized"), "readings"))


def arrival_lag_by_batch(raw: DataFrame, lookback_hours: float = LOOKBACK_HOURS) -> DataFrame:
    """Per batch: rows, timed rows, rows later than the lookback, largest lag, rows ahead of arrival."""
    lag = hours_between("ingested_at", "timestamp")
    return (raw.groupBy("ingestion_batch_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count("timestamp").alias("timed_rows"),
                 F.count_if(lag > lookback_hours).alias("late_rows"),
                 F.max(lag).alias("max_lag_hours"),
                 F.count_if(F.col("timestamp") > F.col("ingested_at")).alias("ahead_rows")))


def future_dated_readings(raw: DataFrame) -> DataFrame:
    """Readings stamped after the end of their batch (the batch id read as a UTC time)."""
    batch_end = batch_id_to_timestamp("ingestion_batch_id")
    ahead_micros = F.unix_micros("timestamp") - F.unix_micros(batch_end)
    return (raw.where(F.col("timestamp") > batch_end)
            .select("event_id", "device_id", "timestamp", "ingestion_batch_id",
                    F.floor(ahead_micros / F.lit(60_000_000)).cast("long")
                    .alias("minutes_ahead")))


def shifted_event_ids(raw: DataFrame) -> DataFrame:
    """Business ids seen at two or more distinct event times, with the time spread.

    Most ids are unique, so readings are dealt by id before anything is grouped, and into more
    tasks the more there are: a task holds about ``READINGS_PER_TASK`` of them.
    """
    timed = (raw.where(F.col("event_id").isNotNull() & F.col("device_id").isNotNull()
                       & F.col("timestamp").isNotNull())
             .select("event_id", "device_id", "timestamp"))
    per_time = timed.repartition(1 + raw.count() // READINGS_PER_TASK, "event_id", "device_id").distinct()
    return (per_time.groupBy("event_id", "device_id")
            .agg(F.count(F.lit(1)).alias("times"), F.min("timestamp").alias("first_ts"),
                 F.max("timestamp").alias("last_ts"))
            .where(F.col("times") >= 2)
            .withColumn("spread_hours", hours_between("last_ts", "first_ts")))


def file_copy_profile(raw: DataFrame) -> DataFrame:
    """Per source file: rows, distinct rows, repeats, the most copies of one row, arrivals.

    Copies are counted by grouping on all ten columns (NULL equals NULL), so
    the per-row counts are partial-aggregated before any shuffle.
    """
    per_row = raw.groupBy(*RAW_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    per_file = (per_row.groupBy("source_file")
                .agg(F.sum("_copies").cast("long").alias("rows"),
                     F.count(F.lit(1)).alias("distinct_rows"),
                     F.max("_copies").cast("long").alias("max_copies"),
                     F.count_distinct("ingested_at").alias("arrivals")))
    return per_file.select("source_file", "rows", "distinct_rows",
                           (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
                           "max_copies", "arrivals")


def device_hour_gaps(hourly: DataFrame) -> DataFrame:
    """Maximal runs of empty hours between a device's first and last hour with valid energy.

    A device's hours are pooled across buildings; ``lead`` over the device's
    distinct hours finds each jump longer than one hour, and the jump's
    interior is one gap. The work is one window partitioned by device.
    """
    hours = (hourly.where(F.col("device_id").isNotNull() & F.col("event_hour").isNotNull())
             .select("device_id", "event_hour").distinct())
    w = Window.partitionBy("device_id").orderBy("event_hour")
    nxt = F.lead("event_hour").over(w)
    step = (F.unix_micros(nxt) - F.unix_micros("event_hour")) / F.lit(MICROS_PER_HOUR)
    jumps = hours.select("device_id", "event_hour", step.cast("long").alias("_step"))
    return (jumps.where(F.col("_step") > 1)
            .select("device_id",
                    F.timestamp_micros(F.unix_micros("event_hour") + F.lit(MICROS_PER_HOUR))
                    .alias("gap_start"),
                    (F.col("_step") - 1).alias("gap_hours")))
