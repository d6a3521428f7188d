"""Lineage stamping: give unstamped readings a batch id, file name, arrival time and event id."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from gridlake.config import BATCH_FILE_PREFIX
from gridlake.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from gridlake.operators.incremental import ts_literal
from gridlake.schemas import RAW_COLUMNS


def batch_id_for(execution_ts: dt.datetime) -> str:
    """The batch id of a run: its execution time as yyyyMMddHHmmss in UTC."""
    return execution_ts.astimezone(dt.timezone.utc).strftime("%Y%m%d%H%M%S")


def utc_minute_text(ts: Column | str) -> Column:
    """A timestamp as yyyyMMddHHmm in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros_of_day = F.pmod(F.unix_micros(c), F.lit(MICROS_PER_DAY))
    hours = F.floor(micros_of_day / F.lit(MICROS_PER_HOUR)).cast("int")
    minutes = F.floor(F.pmod(micros_of_day, F.lit(MICROS_PER_HOUR)) / F.lit(60_000_000)).cast("int")
    return F.concat(F.date_format(utc_date(c), "yyyyMMdd"),
                    F.lpad(hours.cast("string"), 2, "0"), F.lpad(minutes.cast("string"), 2, "0"))


def stamp_batch(readings: DataFrame, execution_ts: dt.datetime, ingested_at: dt.datetime,
                prefix: str = BATCH_FILE_PREFIX) -> DataFrame:
    """Add batch id, source file and one arrival time for the batch, and derive the event id
    as ``<device_id>_<yyyyMMddHHmm>`` of the reading's own time."""
    batch_id = batch_id_for(execution_ts)
    stamped = readings.select(
        F.lit(batch_id).alias("ingestion_batch_id"),
        F.concat(F.col("device_id"), F.lit("_"), utc_minute_text("timestamp")).alias("event_id"),
        "device_id", "building_id", "timestamp", "energy_consumption", "temperature", "status",
        ts_literal(ingested_at).alias("ingested_at"),
        F.lit(f"{prefix}{batch_id}.jsonl").alias("source_file"))
    return stamped.select(*RAW_COLUMNS)
