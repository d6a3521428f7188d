"""Stored models brought up to date after a load, redoing only what its readings touch.

A reading's key holds its time, so a load changes hours and building-days of its own event dates
only. Device baselines cover all history; they are merged from one row per device and date
(hours, mean and squared deviation), of which a load replaces a few, and no hour is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlake.functions.time import utc_date
from gridlake.operators import rollups
from gridlake.operators.incremental import date_filter, on_dates
from gridlake.operators.staging import stage_events
from gridlake.plans.impact import kpi_changes, pending_rows
from gridlake.schemas import ANOMALY_SCHEMA, HOURLY_SCHEMA, KPI_SCHEMA, STAGING_CLUSTER, STAGING_SCHEMA
from gridlake.session import Workspace, materialize
from gridlake.sources.landing import RAW_TABLE_SCHEMA
from gridlake.sources.tables import TableFolder
from gridlake.sources.versions import read_current, replace_partitions

HOUR_KEYS = ["building_id", "device_id", "event_hour"]
HOUR_VALUES = [c for c in HOURLY_SCHEMA.fieldNames() if c not in HOUR_KEYS]


def hour_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Device-hours that differ in any column, or are in one table only; NULL keys match each other.

    ``change`` says whether the hour was added, removed or changed in its mean energy by more than a
    billionth; it is NULL for hours that differ in other columns only.
    """
    side = lambda df, tag: df.select(F.struct(*HOUR_KEYS).alias(f"{tag}_key"), F.struct(*HOUR_VALUES).alias(tag))
    both = side(old, "old").join(side(new, "new"), F.col("old_key").eqNullSafe(F.col("new_key")), "full_outer")
    before, after = F.col("old.avg_energy_kwh"), F.col("new.avg_energy_kwh")
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
              .when(F.abs(before - after) > 1e-9 * F.greatest(F.abs(before), F.abs(after)), "changed"))
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        F.coalesce("new_key", "old_key").alias("key"), F.coalesce("new", "old").getField("event_date").alias("event_date"),
        change.alias("change")).select("key.*", "event_date", "change")


class StoredModels:
    """Hourly energy, its moments per device and date, KPIs and anomalies under ``root``, all by event date."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        moments = rollups.daily_moments(spark.createDataFrame([], HOURLY_SCHEMA)).schema
        self.schemas = {"hourly": HOURLY_SCHEMA, "moments": moments, "kpis": KPI_SCHEMA, "anomalies": ANOMALY_SCHEMA}

    def read(self, name: str) -> DataFrame:
        return read_current(self.spark, f"{self.root}/{name}", self.schemas[name])

    def baseline(self) -> DataFrame:
        """Hours, mean and deviation per device over all history."""
        return rollups.merged_baseline(self.read("moments"))

    def _replace(self, name: str, rows: DataFrame, dates: list = ()) -> None:
        replace_partitions(rows.select(*self.schemas[name].fieldNames()), f"{self.root}/{name}", "event_date", ["building_id"], dates)

    def _score(self) -> None:
        self._replace("anomalies", rollups.score_hours(self.read("hourly"), self.baseline()),
                      [r[0] for r in self.read("anomalies").select("event_date").distinct().collect()])

    def build(self, raw: DataFrame) -> None:
        """Build everything from all raw readings."""
        staged = materialize(stage_events(raw))
        self._replace("hourly", rollups.device_hourly_energy(staged))
        self._replace("moments", rollups.daily_moments(self.read("hourly")))
        self._replace("kpis", rollups.building_energy_kpis(self.read("hourly"), rollups.device_daily_quality(staged)))
        self._score()

    def restage(self, raw: DataFrame, dates: list) -> DataFrame:
        """Bring the event dates ``dates`` in line with ``raw``, all readings there are now; the hours that changed.

        Only raw readings of these dates are staged again, and only dates with a difference are
        rewritten. Anomalies are rescored from the stored hours.
        """
        staged = materialize(stage_events(on_dates(raw, dates)))
        hourly, kept = materialize(rollups.device_hourly_energy(staged)), date_filter(dates)
        changes = materialize(hour_changes(self.read("hourly").where(kept), hourly))
        kpis = materialize(rollups.building_energy_kpis(hourly, rollups.device_daily_quality(staged)))
        of = lambda rows: [r[0] for r in rows.select("event_date").distinct().collect()]
        new_days = of(kpi_changes(self.read("kpis").where(kept), kpis))
        if new_days:
            self._replace("kpis", kpis.where(date_filter(new_days)), new_days)
        new_hours = of(changes)
        if new_hours:
            self._replace("hourly", hourly.where(date_filter(new_hours)), new_hours)
            self._replace("moments", rollups.daily_moments(self.read("hourly").where(date_filter(new_hours))), new_hours)
            self._score()
        return changes

    def refresh(self, raw: DataFrame, loaded: DataFrame) -> DataFrame:
        """Take in ``loaded`` rows on top of ``raw``; the hours that changed."""
        return self.restage(raw.unionByName(loaded), dates_of(loaded))


def dates_of(raw: DataFrame) -> list:
    """The event dates that raw rows fall on, None for rows without a time: a few per batch."""
    return [r[0] for r in raw.select(utc_date("timestamp")).distinct().collect()]


def refresh_models_after_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per device: the hours that loading the pending files adds, removes and changes, and its baseline afterwards."""
    raw = TableFolder(spark, folder).meter_readings()
    models = StoredModels(spark, Workspace(spark, "refresh_models_after_load").root)
    models.build(raw)
    changes = models.refresh(raw, pending_rows(spark, folder)).where("change is not null")
    counted = (changes.where("building_id is not null and device_id is not null").groupBy("building_id", "device_id")
               .agg(*[F.count_if(F.col("change") == kind).alias(f"hours_{kind}") for kind in ("added", "removed", "changed")]))
    deviation = F.when(F.col("stddev_energy_kwh") < 1e-9, 0.0).otherwise(F.col("stddev_energy_kwh"))
    return counted.join(models.baseline(), ["building_id", "device_id"], "left").select(
        "building_id", "device_id", "hours_added", "hours_removed", "hours_changed",
        F.coalesce("hours", F.lit(0)).alias("hours"), "mean_energy_kwh", deviation.alias("stddev_energy_kwh"))


def withdraw_batch(spark: SparkSession, folder: str, batch_id: str = "20260215000000") -> DataFrame:
    """Take back a loaded batch: raw, staging and models become as if it had never arrived.

    The withdrawn rows are kept apart. Raw and staging are rewritten on the batch's own event dates
    only. Per date with readings that showed the batch's copy: how many are gone, how many show another
    batch's copy now, and how many readings are left.
    """
    ws = Workspace(spark, "withdraw_batch")
    given = TableFolder(spark, folder).meter_readings()
    cluster = ["building_id", "device_id"]
    replace_partitions(given.withColumn("event_date", utc_date("timestamp")), ws.path("raw"), "event_date", cluster)
    raw = read_current(spark, ws.path("raw"), RAW_TABLE_SCHEMA)
    replace_partitions(stage_events(raw), ws.path("staging"), "event_date", STAGING_CLUSTER, dealt=True)
    models = StoredModels(spark, ws.path("models"))
    models.build(raw)

    ours = F.col("ingestion_batch_id") == batch_id
    withdrawn = materialize(raw.where(ours))
    dates = dates_of(withdrawn)
    touched = date_filter(dates)
    before = read_current(spark, ws.path("staging"), STAGING_SCHEMA).where(ours).select("event_sk", "event_date")
    replace_partitions(raw.where(touched & ~F.coalesce(ours, F.lit(False))), ws.path("raw"), "event_date", cluster, dates)
    raw = read_current(spark, ws.path("raw"), RAW_TABLE_SCHEMA)
    replace_partitions(stage_events(raw.where(touched)), ws.path("staging"), "event_date", STAGING_CLUSTER, dates, dealt=True)
    models.restage(raw, dates)

    after = read_current(spark, ws.path("staging"), STAGING_SCHEMA).where(touched).select(
        F.col("event_sk").alias("_left"), F.col("event_date").alias("_date"))
    shown = before.join(after, before["event_sk"] == after["_left"], "left").groupBy("event_date").agg(
        F.count_if(F.col("_left").isNull()).alias("readings_removed"), F.count("_left").alias("readings_restored"))
    left = after.groupBy("_date").agg(F.count(F.lit(1)).alias("readings_left"))
    return shown.join(left, F.col("event_date").eqNullSafe(F.col("_date")), "left").select(
        "event_date", "readings_removed", "readings_restored", F.coalesce("readings_left", F.lit(0)).alias("readings_left"))
