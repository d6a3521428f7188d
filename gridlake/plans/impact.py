"""What loading the pending landing files changes in the marts.

New rows can only change the event dates they fall on (a staging key holds
the event time) and the devices they belong to (the key holds the device).
Both comparisons therefore rebuild only the affected slice, before and after
the load, instead of the whole history twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from gridlake.functions.time import utc_date
from gridlake.operators import rollups
from gridlake.operators.incremental import date_filter, on_dates
from gridlake.operators.staging import stage_events
from gridlake.session import materialize
from gridlake.sources import landing
from gridlake.sources.jsonl import parse_json_lines
from gridlake.sources.tables import TableFolder

KPI_VALUES = ["building_avg_energy_kwh", "building_peak_energy_kwh",
              "building_avg_temperature_celsius", "total_events",
              "invalid_negative_energy_events", "null_metric_events", "avg_null_ratio",
              "offline_events"]


def pending_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows the load of the pending landing files would append (not written)."""
    parsed = parse_json_lines(TableFolder(spark, folder).landing_lines())
    return materialize(landing.loaded_rows(parsed))


def _differs(old: Column, new: Column, rel: float = 1e-9) -> Column:
    """NULL-safe difference; numbers differ when their relative gap exceeds ``rel`` (0: exactly)."""
    gap = (F.abs(old - new) > F.lit(rel) * F.greatest(F.abs(old), F.abs(new))) if rel else old != new
    return F.when(old.isNull() & new.isNull(), F.lit(False)).when(
        old.isNull() | new.isNull(), F.lit(True)).otherwise(gap)


def kpi_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Building-days added, removed or changed between two KPI tables (NULL keys match)."""
    o = old.select(F.col("building_id").alias("o_b"), F.col("event_date").alias("o_d"),
                   *[F.col(c).alias(f"o_{c}") for c in KPI_VALUES], F.lit(True).alias("_o"))
    n = new.select(F.col("building_id").alias("n_b"), F.col("event_date").alias("n_d"),
                   *[F.col(c).alias(f"n_{c}") for c in KPI_VALUES], F.lit(True).alias("_n"))
    cond = F.col("o_b").eqNullSafe(F.col("n_b")) & F.col("o_d").eqNullSafe(F.col("n_d"))
    joined = o.join(n, cond, "full_outer")
    changed = None
    for c in KPI_VALUES:
        exact = old.schema[c].dataType.typeName() in ("integer", "long")
        term = _differs(F.col(f"o_{c}"), F.col(f"n_{c}"), 0.0 if exact else 1e-9)
        changed = term if changed is None else (changed | term)
    change = (F.when(F.col("_o").isNull(), F.lit("added"))
              .when(F.col("_n").isNull(), F.lit("removed"))
              .when(changed, F.lit("changed")))
    return (joined.select(F.coalesce("o_b", "n_b").alias("building_id"),
                          F.when(F.col("_o").isNotNull(), F.col("o_d"))
                          .otherwise(F.col("n_d")).alias("event_date"),
                          change.alias("change"),
                          F.col("o_total_events").alias("old_total_events"),
                          F.col("n_total_events").alias("new_total_events"))
            .where(F.col("change").isNotNull()))


def _kpis(raw: DataFrame) -> DataFrame:
    staged = stage_events(raw)
    return rollups.building_energy_kpis(rollups.device_hourly_energy(staged),
                                        rollups.device_daily_quality(staged))


def kpi_changes_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Building-days whose KPIs change when the pending landing files are loaded."""
    raw = TableFolder(spark, folder).meter_readings()
    new_rows = pending_rows(spark, folder)
    dates = [r[0] for r in new_rows.select(utc_date("timestamp").alias("d")).distinct().collect()]
    old_raw = on_dates(raw, dates)
    new_raw = old_raw.unionByName(new_rows)
    return kpi_changes(_kpis(old_raw), _kpis(new_raw))


def anomaly_flag_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Device-hours whose anomaly flag flips when the pending landing files are loaded."""
    raw = TableFolder(spark, folder).meter_readings()
    new_rows = pending_rows(spark, folder)
    devices = new_rows.where(F.col("device_id").isNotNull()).select("device_id").distinct()
    dates = [r[0] for r in new_rows.select(utc_date("timestamp")).distinct().collect()]
    old_raw = raw.join(devices, ["device_id"], "left_semi")
    touched = on_dates(old_raw, dates).unionByName(new_rows.join(devices, ["device_id"], "left_semi"))

    keys = ["building_id", "device_id", "event_hour"]
    old_hours = materialize(rollups.device_hourly_energy(stage_events(old_raw)))
    # Hours of all other dates stay as they are; only the baselines they are scored against move.
    new_hours = old_hours.where(~F.coalesce(date_filter(dates), F.lit(False))).unionByName(
        rollups.device_hourly_energy(stage_events(touched)))

    def scored(hourly: DataFrame, tag: str) -> DataFrame:
        return rollups.energy_anomalies(hourly).select(
            *[F.col(k).alias(f"{tag}_{k}") for k in keys], F.col("z_score").alias(f"{tag}_z_score"),
            F.col("is_anomaly").alias(f"{tag}_is_anomaly"))

    cond = None
    for k in keys:
        term = F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}"))
        cond = term if cond is None else (cond & term)
    both = scored(old_hours, "old").join(scored(new_hours, "new"), cond, "inner")
    return both.where(F.col("old_is_anomaly") != F.col("new_is_anomaly")).select(
        *[F.col(f"old_{k}").alias(k) for k in keys], "old_z_score", "new_z_score",
        "old_is_anomaly", "new_is_anomaly")
