"""Profile jobs over the raw feed: arrival lag, clock drift, shifted ids, file copies, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators import profiling, rollups
from gridlake.operators.staging import stage_events
from gridlake.sources.tables import TableFolder


def arrival_lag_by_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded batch: how late readings arrived and how many miss the two-day lookback."""
    return profiling.arrival_lag_by_batch(TableFolder(spark, folder).meter_readings())


def future_dated_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings stamped after the end of the batch that carried them."""
    return profiling.future_dated_readings(TableFolder(spark, folder).meter_readings())


def shifted_event_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Business ids seen at several event times (time-shifted copies)."""
    return profiling.shifted_event_ids(TableFolder(spark, folder).meter_readings())


def file_copy_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per loaded file: exact repeated rows, exposing in-file copies and double loads."""
    return profiling.file_copy_profile(TableFolder(spark, folder).meter_readings())


def device_hour_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of empty hours per device between its first and last hour with valid energy."""
    staged = stage_events(TableFolder(spark, folder).meter_readings())
    return profiling.device_hour_gaps(rollups.device_hourly_energy(staged))
