"""Hourly, daily and per-device rollups, the building KPI mart and anomaly scoring.

Every rollup aggregates before it joins: Spark computes partial aggregates
in each task, so only one row per group and task crosses the shuffle, and a
building with a large share of the readings costs no more than its groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridlake.config import ANOMALY_Z_THRESHOLD, MAX_NULL_RATIO
from gridlake.functions.metrics import flag_anomaly, ratio_half_up, z_score
from gridlake.functions.time import utc_date, utc_hour
from gridlake.operators.staging import valid_readings


def device_hourly_energy(staged: DataFrame) -> DataFrame:
    """Per building, device and UTC hour over valid readings: mean, peak, mean temperature, count.

    Readings without valid energy are dropped with their temperatures; empty
    hours produce no row; NULL ids or hours form their own groups.
    """
    return (valid_readings(staged)
            .groupBy("building_id", "device_id",
                     utc_hour("event_timestamp").alias("event_hour"))
            .agg(F.avg("energy_consumption_kwh").alias("avg_energy_kwh"),
                 F.max("energy_consumption_kwh").alias("peak_energy_kwh"),
                 F.avg("temperature_celsius").alias("avg_temperature_celsius"),
                 F.count(F.lit(1)).alias("events_in_hour"))
            .select("building_id", "device_id", "event_hour",
                    utc_date("event_hour").alias("event_date"),
                    "avg_energy_kwh", "peak_energy_kwh", "avg_temperature_celsius",
                    "events_in_hour"))


def device_daily_quality(staged: DataFrame) -> DataFrame:
    """Per building, device and date over all staged rows: defect counts and the null ratio."""
    return (staged
            .groupBy("building_id", "device_id", "event_date")
            .agg(F.count(F.lit(1)).alias("events_received"),
                 F.count_if(F.col("had_negative_energy")).alias("invalid_negative_energy_events"),
                 F.count_if(F.col("had_null_metric")).alias("null_metric_events"),
                 F.count_if(F.col("status_normalized") == "offline").alias("offline_events"))
            .withColumn("null_ratio", ratio_half_up("null_metric_events", "events_received")))


def building_daily_energy(hourly: DataFrame) -> DataFrame:
    """Per building and date: unweighted means of the hourly means, peak, and event total."""
    return (hourly.groupBy("building_id", "event_date")
            .agg(F.avg("avg_energy_kwh").alias("building_avg_energy_kwh"),
                 F.max("peak_energy_kwh").alias("building_peak_energy_kwh"),
                 F.avg("avg_temperature_celsius").alias("building_avg_temperature_celsius"),
                 F.sum("events_in_hour").cast("long").alias("total_events")))


def building_daily_quality(quality: DataFrame) -> DataFrame:
    """Per building and date: summed defect counts and the unweighted mean null ratio."""
    return (quality.groupBy("building_id", "event_date")
            .agg(F.sum("invalid_negative_energy_events").cast("long")
                 .alias("invalid_negative_energy_events"),
                 F.sum("null_metric_events").cast("long").alias("null_metric_events"),
                 F.avg("null_ratio").alias("avg_null_ratio"),
                 F.sum("offline_events").cast("long").alias("offline_events")))


def building_energy_kpis(hourly: DataFrame, quality: DataFrame) -> DataFrame:
    """Daily building KPIs: the energy side left-joined to the quality side on building and date.

    Plain equality, so NULL keys find no quality row; a building-day without
    valid energy has no row at all.
    """
    energy = building_daily_energy(hourly)
    defects = building_daily_quality(quality)
    joined = energy.join(defects, ["building_id", "event_date"], "left")
    return joined.select("building_id", "event_date", "building_avg_energy_kwh",
                         "building_peak_energy_kwh", "building_avg_temperature_celsius",
                         "total_events", "invalid_negative_energy_events",
                         "null_metric_events", "avg_null_ratio", "offline_events")


def device_baseline(hourly: DataFrame) -> DataFrame:
    """Per device over all its hours: hour count, mean and sample deviation of hourly means."""
    return (hourly.where(F.col("building_id").isNotNull() & F.col("device_id").isNotNull())
            .groupBy("building_id", "device_id")
            .agg(F.count(F.lit(1)).alias("hours"),
                 F.avg("avg_energy_kwh").alias("mean_energy_kwh"),
                 F.stddev_samp("avg_energy_kwh").alias("stddev_energy_kwh")))


def daily_moments(hourly: DataFrame) -> DataFrame:
    """Per device and date: hours, mean and summed squared deviation of the hourly means."""
    return (hourly.where(F.col("building_id").isNotNull() & F.col("device_id").isNotNull())
            .groupBy("building_id", "device_id", "event_date")
            .agg(F.count(F.lit(1)).alias("hours"), F.avg("avg_energy_kwh").alias("mean_energy_kwh"),
                 (F.var_pop("avg_energy_kwh") * F.count(F.lit(1))).alias("squares")))


def merged_baseline(moments: DataFrame) -> DataFrame:
    """The device baseline from ``daily_moments``, as ``device_baseline`` gives it from all hours.

    Squared deviations are moved to the common mean before they are added; nothing is ever
    subtracted, so an extreme reading that a load replaces leaves no trace.
    """
    device = Window.partitionBy("building_id", "device_id")
    weighted = F.sum(F.col("hours") * F.col("mean_energy_kwh")).over(device) / F.sum("hours").over(device)
    apart = F.col("mean_energy_kwh") - F.col("_mean")
    return (moments.withColumn("_mean", weighted).groupBy("building_id", "device_id")
            .agg(F.sum("hours").cast("long").alias("hours"), F.first("_mean").alias("mean_energy_kwh"),
                 F.sum(F.col("squares") + F.col("hours") * apart * apart).alias("_squares"))
            .select("building_id", "device_id", "hours", "mean_energy_kwh",
                    F.sqrt(F.try_divide(F.col("_squares"), F.col("hours") - 1)).alias("stddev_energy_kwh")))


def score_hours(hourly: DataFrame, baseline: DataFrame, threshold: float = ANOMALY_Z_THRESHOLD) -> DataFrame:
    """Score device-hours against a baseline per device; one without a baseline is never flagged.

    The join lets adaptive execution pick a broadcast from the measured size of the
    baseline, and otherwise a shuffle join, so a large fleet never forces a broadcast.
    """
    scored = hourly.join(baseline.drop("hours"), ["building_id", "device_id"], "left")
    z = z_score("avg_energy_kwh", "mean_energy_kwh", "stddev_energy_kwh")
    return (scored.withColumn("z_score", z)
            .withColumn("is_anomaly", flag_anomaly("z_score", threshold))
            .select("building_id", "device_id", "event_date", "event_hour", "avg_energy_kwh",
                    "mean_energy_kwh", "stddev_energy_kwh", "z_score", "is_anomaly"))


def energy_anomalies(hourly: DataFrame, threshold: float = ANOMALY_Z_THRESHOLD) -> DataFrame:
    """Score every device-hour against its device's all-history baseline."""
    return score_hours(hourly, device_baseline(hourly), threshold)


def building_anomaly_summary(anomalies: DataFrame) -> DataFrame:
    """Per building and date: scored and flagged hours, flagged devices, largest |z|."""
    flagged = F.col("is_anomaly")
    return (anomalies.groupBy("building_id", "event_date")
            .agg(F.count(F.lit(1)).alias("scored_hours"),
                 F.count_if(flagged).alias("anomalous_hours"),
                 F.count_distinct(F.when(flagged, F.col("device_id"))).alias("anomalous_devices"),
                 F.max(F.abs("z_score")).alias("max_abs_z")))


def top_anomalous_devices(anomalies: DataFrame, top_n: int = 10) -> DataFrame:
    """The ``top_n`` devices with the most flagged hours, ranked with deterministic ties.

    Counting shrinks the data to one row per flagged device before the global
    ranking, and the ranking keeps only ``top_n`` rows per task before merging.
    """
    counts = (anomalies
              .where(F.col("is_anomaly") & F.col("building_id").isNotNull()
                     & F.col("device_id").isNotNull())
              .groupBy("building_id", "device_id")
              .agg(F.count(F.lit(1)).alias("anomalous_hours"),
                   F.max(F.abs("z_score")).alias("max_abs_z")))
    ordered = counts.orderBy(F.col("anomalous_hours").desc(), F.col("device_id").asc(),
                             F.col("building_id").asc()).limit(top_n)
    ranked = ordered.withColumn(
        "rank", F.row_number().over(Window.orderBy(
            F.col("anomalous_hours").desc(), F.col("device_id").asc(),
            F.col("building_id").asc())).cast("long"))
    return ranked.select("rank", "building_id", "device_id", "anomalous_hours", "max_abs_z")


def device_quality_scorecard(quality: DataFrame, max_ratio: float = MAX_NULL_RATIO) -> DataFrame:
    """Whole-history quality per device from the daily counts; the ratio is over the sums."""
    agg = (quality.groupBy("building_id", "device_id")
           .agg(F.count(F.lit(1)).alias("days"),
                F.sum("events_received").cast("long").alias("events_received"),
                F.sum("invalid_negative_energy_events").cast("long")
                .alias("invalid_negative_energy_events"),
                F.sum("null_metric_events").cast("long").alias("null_metric_events"),
                F.sum("offline_events").cast("long").alias("offline_events"),
                F.count_if(F.col("null_ratio") > max_ratio).alias("days_over_threshold")))
    return agg.select("building_id", "device_id", "days", "events_received",
                      "invalid_negative_energy_events", "null_metric_events", "offline_events",
                      ratio_half_up("null_metric_events", "events_received").alias("null_ratio"),
                      "days_over_threshold")


def approx_devices_per_building_day(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting devices per building and day (HyperLogLog++).

    The sketch keeps memory per group fixed however many devices report, and
    merges partial sketches across tasks instead of shuffling device ids.
    """
    return (valid_readings(staged).where(F.col("device_id").isNotNull())
            .groupBy("building_id", "event_date")
            .agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("approx_devices")))


def approx_energy_quantiles(staged: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Per device: count and approximate 50th, 95th and 99th percentiles of valid energy.

    ``percentile_approx`` returns actual readings with rank error at most
    1/accuracy, using a fixed-size sketch per device instead of sorting.
    """
    q = F.percentile_approx("energy_consumption_kwh", [0.5, 0.95, 0.99], accuracy)
    return (valid_readings(staged)
            .where(F.col("building_id").isNotNull() & F.col("device_id").isNotNull())
            .groupBy("building_id", "device_id")
            .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
            .select("building_id", "device_id", "readings",
                    F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                    F.col("_q")[2].alias("p99")))


def building_load_profile(hourly: DataFrame) -> DataFrame:
    """Typical daily shape of a building's consumption: per building and UTC hour of day,
    the unweighted mean of device hourly means over all days, with the device-hours behind
    it and the number of devices. Shows where a building consumes out of hours."""
    hour_of_day = (F.pmod(F.unix_micros("event_hour"), F.lit(86_400_000_000))
                   / F.lit(3_600_000_000)).cast("int")
    return (hourly.where(F.col("event_hour").isNotNull())
            .groupBy("building_id", hour_of_day.alias("hour_of_day"))
            .agg(F.avg("avg_energy_kwh").alias("mean_energy_kwh"),
                 F.max("peak_energy_kwh").alias("peak_energy_kwh"),
                 F.count(F.lit(1)).alias("device_hours"),
                 F.count_distinct("device_id").alias("devices")))
