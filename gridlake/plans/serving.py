"""Tables that people read: the building overview and KPIs published only after their checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlake.config import MAX_NULL_RATIO
from gridlake.operators import rollups
from gridlake.operators.checks import building_freshness, check_null_ratio
from gridlake.operators.history import latest_device_status
from gridlake.operators.incremental import date_filter, on_dates
from gridlake.operators.staging import stage_events
from gridlake.plans.impact import pending_rows
from gridlake.plans.models import ModelBuilder
from gridlake.plans.refresh import dates_of
from gridlake.plans.staging import run_as_of
from gridlake.session import Workspace, materialize
from gridlake.sources.tables import TableFolder, write_table

BUILDING_DAY = ["building_id", "event_date"]


def building_overview(spark: SparkSession, folder: str, logical_date: dt.date = dt.date(2026, 2, 27)) -> DataFrame:
    """Each building's last full day before the run against the week before, stored as a table.

    With the day's anomalous device-hours, the devices whose latest status is not online, and how fresh
    the building's data is. Every part is one row per building before they are joined.
    """
    raw, ws = TableFolder(spark, folder).meter_readings(), Workspace(spark, "building_overview")
    builder, day = ModelBuilder(spark, ws), logical_date - dt.timedelta(days=1)
    staged = builder.staging(stage_events(raw))
    hourly = builder.hourly(staged)
    kpis = rollups.building_energy_kpis(hourly, rollups.device_daily_quality(staged))
    week = F.col("event_date").between(day - dt.timedelta(days=7), day - dt.timedelta(days=1))
    of_day = F.col("event_date") == F.lit(day)
    energy = kpis.where(of_day | week).groupBy("building_id").agg(
        F.max(F.when(of_day, F.col("building_avg_energy_kwh"))).alias("avg_energy_kwh"),
        F.max(F.when(of_day, F.col("building_peak_energy_kwh"))).alias("peak_energy_kwh"),
        F.avg(F.when(week, F.col("building_avg_energy_kwh"))).alias("week_before_avg_energy_kwh"))
    flagged = rollups.energy_anomalies(hourly).where(of_day & F.col("is_anomaly")).groupBy("building_id").agg(
        F.count(F.lit(1)).alias("anomalous_hours"))
    devices = latest_device_status(staged).where("device_id is not null").groupBy("building_id").agg(
        F.count(F.lit(1)).alias("devices"), F.count_if(F.col("status_normalized") != "online").alias("devices_not_online"))
    fresh = building_freshness(raw, run_as_of(spark, folder, logical_date)["as_of"]).select("building_id", "freshness")
    found = raw.where("building_id is not null").select("building_id").distinct()
    for part in (energy, flagged, devices, fresh):
        found = found.join(part, "building_id", "left")
    found = found.fillna(0, ["anomalous_hours", "devices", "devices_not_online"]).select(
        "building_id", "avg_energy_kwh", "peak_energy_kwh", "week_before_avg_energy_kwh", "anomalous_hours", "devices",
        "devices_not_online", "freshness")
    write_table(found, ws.path("overview"), cluster_by=["building_id"])
    return spark.read.schema(found.schema).parquet(ws.path("overview"))


def passing_days(kpis: DataFrame, quality: DataFrame, max_ratio: float = MAX_NULL_RATIO) -> DataFrame:
    """KPI rows with a known building and date of which no device misses too many metrics."""
    failing = check_null_ratio(quality, max_ratio).select(*BUILDING_DAY).distinct()
    return kpis.where("building_id is not null and event_date is not null").join(failing, BUILDING_DAY, "left_anti")


def decide(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Whether each new building-day is published, keeps its old row or is held back.

    ``old`` and ``new`` are KPIs with the daily quality behind them. The row that readers see is in
    ``shown``, NULL if there is none, and the new one in ``row``.
    """
    row = lambda kpis, name: kpis.select(*[F.col(c).alias(f"{name}_{c}") for c in BUILDING_DAY], F.struct(*kpis.columns).alias(name))
    same = lambda name: [F.col(c).eqNullSafe(F.col(f"{name}_{c}")) for c in BUILDING_DAY]
    every = new[0].select(*BUILDING_DAY, F.struct(*new[0].columns).alias("row"))
    both = every.join(row(passing_days(*new), "good"), same("good"), "left").join(row(passing_days(*old), "last"), same("last"), "left")
    decision = F.when(F.col("good").isNotNull(), "published").when(F.col("last").isNotNull(), "kept").otherwise("held")
    return both.select(*BUILDING_DAY, decision.alias("decision"), "row", F.coalesce("good", "last").alias("shown"))


def publish_checked_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """KPIs after the pending load: a building-day that fails its checks keeps its last good values or stays hidden.

    Stores what readers see and, apart from it, the new rows that failed. Only dates that the load
    touches are built again.
    """
    raw, loaded = TableFolder(spark, folder).meter_readings(), pending_rows(spark, folder)
    ws, dates = Workspace(spark, "publish_checked_kpis"), dates_of(loaded)
    built = lambda staged: (rollups.device_hourly_energy(staged), rollups.device_daily_quality(staged))
    hourly, quality = map(materialize, built(materialize(stage_events(raw))))
    touched = built(materialize(stage_events(on_dates(raw, dates).unionByName(loaded))))
    others = ~F.coalesce(date_filter(dates), F.lit(False))
    new_hourly, new_quality = (old.where(others).unionByName(new) for old, new in zip((hourly, quality), touched))
    decided = materialize(decide((rollups.building_energy_kpis(hourly, quality), quality),
                                 (rollups.building_energy_kpis(new_hourly, new_quality), new_quality)))
    write_table(decided.where("decision <> 'held'").select("shown.*"), ws.path("building_energy_kpis"), ["event_date"], ["building_id"])
    write_table(decided.where("decision <> 'published'").select("row.*"), ws.path("failed_kpis"), ["event_date"], ["building_id"])
    return decided.select(*BUILDING_DAY, "decision", "shown.building_avg_energy_kwh", "shown.building_peak_energy_kwh", "shown.total_events")
