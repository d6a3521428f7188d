"""Model jobs over the raw readings: staging, hourly energy, daily quality, KPIs, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.functions.keys import event_key
from gridlake.operators import rollups
from gridlake.operators.checks import check_not_null_columns
from gridlake.operators.checks import check_null_ratio as null_ratio_rule
from gridlake.operators.history import latest_device_status as latest_status
from gridlake.operators.profiling import status_spellings
from gridlake.operators.staging import stage_events
from gridlake.plans.publish import publish_table, publish_view
from gridlake.schemas import (
    ANOMALY_SCHEMA,
    HOURLY_SCHEMA,
    KPI_SCHEMA,
    STAGING_CLUSTER,
    STAGING_SCHEMA,
)
from gridlake.session import Workspace
from gridlake.sources.tables import TableFolder

PARTITION = ["event_date"]
CLUSTER = ["building_id", "device_id"]


def full_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Staging rebuilt in full from every raw reading in ``folder`` (lazy, not stored)."""
    return stage_events(TableFolder(spark, folder).meter_readings())


class ModelBuilder:
    """Builds and publishes the models of one run under one work folder.

    The hourly table is built once and read back by both marts; the daily
    quality model is a view.
    """

    def __init__(self, spark: SparkSession, workspace: Workspace):
        self.spark = spark
        self.ws = workspace

    def staging(self, staged: DataFrame) -> DataFrame:
        return publish_table(self.spark, staged, self.ws.path("staging"), STAGING_SCHEMA,
                             PARTITION, STAGING_CLUSTER, dealt=True)

    def hourly(self, staged: DataFrame) -> DataFrame:
        return publish_table(self.spark, rollups.device_hourly_energy(staged),
                             self.ws.path("device_hourly_energy"), HOURLY_SCHEMA,
                             PARTITION, CLUSTER)

    def daily_quality(self, staged: DataFrame, view_name: str = "device_daily_quality"):
        return publish_view(rollups.device_daily_quality(staged), view_name)

    def kpis(self, hourly: DataFrame, quality: DataFrame) -> DataFrame:
        return publish_table(self.spark, rollups.building_energy_kpis(hourly, quality),
                             self.ws.path("building_energy_kpis"), KPI_SCHEMA,
                             PARTITION, ["building_id"])

    def anomalies(self, hourly: DataFrame) -> DataFrame:
        return publish_table(self.spark, rollups.energy_anomalies(hourly),
                             self.ws.path("energy_anomalies"), ANOMALY_SCHEMA,
                             PARTITION, CLUSTER)


def stage_readings_full(spark: SparkSession, folder: str) -> DataFrame:
    """Full build of the staging table from all raw readings, stored by event date."""
    builder = ModelBuilder(spark, Workspace(spark, "stage_readings_full"))
    return builder.staging(full_staging(spark, folder))


def event_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The staging key of every distinct raw (event id, device id, event time)."""
    raw = TableFolder(spark, folder).meter_readings()
    return (raw.select("event_id", "device_id", "timestamp").distinct()
            .withColumn("event_sk", event_key()))


def normalize_status_values(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw status spelling with its normalized value and number of readings."""
    return status_spellings(TableFolder(spark, folder).meter_readings())


def device_hourly_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly rollup per device over valid staged readings, stored by event date."""
    builder = ModelBuilder(spark, Workspace(spark, "device_hourly_energy"))
    return builder.hourly(full_staging(spark, folder))


def device_daily_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Daily quality counts per device over all staged readings, published as a view."""
    builder = ModelBuilder(spark, Workspace(spark, "device_daily_quality"))
    return builder.daily_quality(full_staging(spark, folder))


def building_energy_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Daily building KPIs from the hourly table and the daily quality view, stored by date."""
    builder = ModelBuilder(spark, Workspace(spark, "building_energy_kpis"))
    # Two models read staging, so it is stored once instead of deduplicated twice.
    staged = builder.staging(full_staging(spark, folder))
    hourly = builder.hourly(staged)
    return builder.kpis(hourly, builder.daily_quality(staged))


def device_energy_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Per-device mean and sample deviation of hourly mean energy over all history."""
    staged = full_staging(spark, folder)
    return rollups.device_baseline(rollups.device_hourly_energy(staged)).select(
        "building_id", "device_id", "hours", "mean_energy_kwh", "stddev_energy_kwh")


def energy_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Every device-hour scored against its all-history baseline, stored by date in full."""
    builder = ModelBuilder(spark, Workspace(spark, "energy_anomalies"))
    return builder.anomalies(builder.hourly(full_staging(spark, folder)))


def building_anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per building and day: scored and flagged hours, flagged devices, largest |z|."""
    return rollups.building_anomaly_summary(energy_anomalies(spark, folder))


def top_anomalous_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The ten devices with the most anomalous hours over all history."""
    return rollups.top_anomalous_devices(energy_anomalies(spark, folder), 10)


def device_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-history data-quality scorecard per device from the daily counts."""
    staged = full_staging(spark, folder)
    return rollups.device_quality_scorecard(rollups.device_daily_quality(staged))


def approx_devices_per_building_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting devices per building and day."""
    return rollups.approx_devices_per_building_day(full_staging(spark, folder))


def approx_energy_quantiles_device(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of each device's valid energy."""
    return rollups.approx_energy_quantiles(full_staging(spark, folder))


def latest_device_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's most recent normalized status from the full staging build."""
    return latest_status(full_staging(spark, folder))


def check_null_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Device-days whose rounded null ratio is above 15 percent."""
    return null_ratio_rule(rollups.device_daily_quality(full_staging(spark, folder)))


def check_not_null_staging(spark: SparkSession, folder: str) -> DataFrame:
    """(event_sk, column) for each staged row with a NULL key, device, building or event time."""
    staged = full_staging(spark, folder)
    return check_not_null_columns(
        staged, ["event_sk", "device_id", "building_id", "event_timestamp"], "event_sk")


def building_load_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per building and hour of day: mean hourly energy over all days (the load shape)."""
    staged = full_staging(spark, folder)
    return rollups.building_load_profile(rollups.device_hourly_energy(staged))
