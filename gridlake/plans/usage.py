"""Jobs on energy use: the monthly report and next week's forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators import rollups, trends, usage
from gridlake.plans import models
from gridlake.session import materialize
from gridlake.sources.tables import TableFolder


def monthly_energy_use(spark: SparkSession, folder: str) -> DataFrame:
    """How much each building used per month, how much of it is estimated, and its peak hour."""
    hourly = rollups.device_hourly_energy(models.full_staging(spark, folder))
    archive = TableFolder(spark, folder).read("hourly_energy_archive")
    hours = materialize(trends.with_archive(hourly, archive))  # read more than once
    return usage.monthly_energy_use(hours)


def building_energy_forecast(spark: SparkSession, folder: str,
                             start: dt.datetime = dt.datetime(2026, 2, 20, tzinfo=dt.timezone.utc)) -> DataFrame:
    """Hourly load of each building for the week from ``start``, learned from earlier hours only."""
    return usage.forecast_week(rollups.device_hourly_energy(models.full_staging(spark, folder)), start)
