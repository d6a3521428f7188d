"""Jobs on anomalies, quality and energy levels over time, and on deliveries that repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlake.functions.time import utc_date
from gridlake.operators import rollups, trends
from gridlake.plans import models
from gridlake.plans.publish import publish_table
from gridlake.schemas import RAW_COLUMNS
from gridlake.session import Workspace, materialize
from gridlake.sources import landing
from gridlake.sources.jsonl import parse_json_lines
from gridlake.sources.tables import TableFolder


def _hourly(spark: SparkSession, folder: str) -> DataFrame:
    return rollups.device_hourly_energy(models.full_staging(spark, folder))


def anomaly_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Alerts: unbroken runs of anomalous hours per device, telling one meter from a whole building."""
    return trends.anomaly_episodes(models.energy_anomalies(spark, folder))


def hour_of_day_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Device-hours unusual for that device at that hour of day, stored by event date."""
    scored = trends.hour_of_day_scores(_hourly(spark, folder)).withColumn("event_date", utc_date("event_hour"))
    path = Workspace(spark, "hour_of_day_anomalies").path("hour_of_day_anomalies")
    return publish_table(spark, scored, path, scored.schema, ["event_date"], trends.DEVICE).drop("event_date")


def building_quality_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-day rolling shares of incomplete and of offline readings per building."""
    return trends.building_quality_trend(rollups.device_daily_quality(models.full_staging(spark, folder)))


def device_energy_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week change of each device's mean hourly energy, archived hours included."""
    archive = TableFolder(spark, folder).read("hourly_energy_archive")
    return trends.device_energy_drift(trends.with_archive(_hourly(spark, folder), archive))


def repeated_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """For each file about to be loaded: is it new, or does raw hold its rows already?"""
    tables = TableFolder(spark, folder)
    parsed = materialize(parse_json_lines(tables.landing_lines()))
    delivered = landing.loaded_lines(parsed).select(F.col("source_file").alias("file"), "record.*")
    return trends.repeated_deliveries(delivered, tables.meter_readings(), RAW_COLUMNS)
