"""Check jobs: the data checks run against the staging table after an incremental run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators import checks as rules
from gridlake.plans.runs import check_models, published_models
from gridlake.plans.staging import incremental_result, run_as_of
from gridlake.sources.tables import TableFolder


def check_non_negative_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose cleaned energy is still negative (a regression guard)."""
    staged = incremental_result(spark, folder)
    return rules.check_non_negative(staged, "energy_consumption_kwh").select(
        "event_sk", "energy_consumption_kwh")


def check_unique_event_sk(spark: SparkSession, folder: str) -> DataFrame:
    """Staging keys that occur in more than one row after an incremental run."""
    return rules.check_unique(incremental_result(spark, folder), "event_sk")


def check_accepted_status(spark: SparkSession, folder: str) -> DataFrame:
    """Staged rows whose normalized status is not online, offline or unknown."""
    staged = incremental_result(spark, folder)
    return rules.check_accepted_values(staged, "status_normalized").select(
        "event_sk", "status_normalized")


def check_recent_data(spark: SparkSession, folder: str,
                      logical_date: dt.date = dt.date(2026, 3, 1)) -> DataFrame:
    """One row when the newest staged event is more than six hours older than the run."""
    run = run_as_of(spark, folder, logical_date)
    return rules.check_recent_data(incremental_result(spark, folder), run["as_of"])


def check_source_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per scheduled run: age of the newest raw arrival, graded pass, warn or error."""
    tables = TableFolder(spark, folder)
    return rules.source_freshness(tables.meter_readings(), tables.run_schedule())


def building_freshness(spark: SparkSession, folder: str,
                       logical_date: dt.date = dt.date(2026, 2, 27)) -> DataFrame:
    """Per building: newest event and arrival at the run's time, graded by arrival age."""
    run = run_as_of(spark, folder, logical_date)
    return rules.building_freshness(TableFolder(spark, folder).meter_readings(), run["as_of"])


def data_quality_checks(spark: SparkSession, folder: str,
                        logical_date: dt.date = dt.date(2026, 2, 27)) -> DataFrame:
    """The twelve checks over the models published from an incremental run, one count each."""
    run = run_as_of(spark, folder, logical_date)
    return check_models(spark, published_models(spark, folder, "data_quality_checks"), run["as_of"])
