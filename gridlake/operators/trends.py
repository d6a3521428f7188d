"""Anomalies and data quality over time: alerts, hour-of-day scores, rolling quality and level shifts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from gridlake.config import ANOMALY_Z_THRESHOLD
from gridlake.functions.metrics import flag_anomaly, ratio_half_up
from gridlake.functions.time import MICROS_PER_HOUR, utc_date

DEVICE = ["building_id", "device_id"]
MAD_TO_DEVIATION = 1.4826  # median distance to standard deviation, for normally distributed values
NO_SPREAD = 1e-9  # a smaller deviation counts as none


def known_hours(hourly: DataFrame) -> DataFrame:
    """Hourly rows whose building, device and hour are known."""
    return hourly.where(F.col("building_id").isNotNull() & F.col("device_id").isNotNull() & F.col("event_hour").isNotNull())


def anomaly_episodes(anomalies: DataFrame) -> DataFrame:
    """One row per unbroken run of a device's flagged hours, with how far it reached in the building.

    ``peak_z_score`` is the score furthest from zero, the positive one of two equals.
    ``devices_affected`` is the most devices of the building that were flagged in one hour of
    the episode. Only flagged hours are counted and shuffled.
    """
    flagged = anomalies.where("is_anomaly and event_hour is not null").select(*DEVICE, "event_hour", "z_score")
    affected = flagged.groupBy("building_id", "event_hour").agg(F.count_distinct("device_id").alias("_devices"))
    hour = (F.unix_micros("event_hour") / F.lit(MICROS_PER_HOUR)).cast("long")
    # Hours in a row all have the same distance from their row number.
    run = hour - F.row_number().over(Window.partitionBy(*DEVICE).orderBy("event_hour"))
    return (flagged.withColumn("_run", run).join(affected, ["building_id", "event_hour"])
            .groupBy(*DEVICE, "_run")
            .agg(F.min("event_hour").alias("episode_start"), F.max("event_hour").alias("episode_end"),
                 F.count(F.lit(1)).alias("hours"),
                 F.max_by("z_score", F.struct(F.abs("z_score"), "z_score")).alias("peak_z_score"),
                 F.max("_devices").alias("devices_affected"))
            .drop("_run"))


def hour_of_day_scores(hourly: DataFrame, threshold: float = ANOMALY_Z_THRESHOLD) -> DataFrame:
    """Score each device-hour against the same hour of all days of that device, by exact medians.

    A few extreme readings move neither the median nor the median distance from it. Both are taken
    in one pass over a group of one row per day. ``robust_score`` reads like a z-score and is NULL when
    the median distance is zero.
    """
    peers = Window.partitionBy(*DEVICE, F.pmod((F.unix_micros("event_hour") / F.lit(MICROS_PER_HOUR)).cast("long"), F.lit(24)))
    distance = F.abs(F.col("avg_energy_kwh") - F.col("median_energy_kwh"))
    spread = F.when(F.col("mad_energy_kwh") >= NO_SPREAD, MAD_TO_DEVIATION * F.col("mad_energy_kwh"))
    return (known_hours(hourly).select(*DEVICE, "event_hour", "avg_energy_kwh")
            .withColumn("median_energy_kwh", F.median("avg_energy_kwh").over(peers))
            .withColumn("_distance", distance)
            .withColumn("mad_energy_kwh", F.median("_distance").over(peers)).drop("_distance")
            .withColumn("robust_score", (F.col("avg_energy_kwh") - F.col("median_energy_kwh")) / spread)
            .withColumn("is_anomaly", flag_anomaly("robust_score", threshold)))


def building_quality_trend(quality: DataFrame, days: int = 7) -> DataFrame:
    """Share of readings with a missing metric and of offline ones over the last ``days`` calendar days.

    One row per building and date with readings. Every reading weighs the same; days without
    readings add nothing. Devices are summed up first, so the window sees one row per day.
    """
    daily = (quality.where(F.col("building_id").isNotNull() & F.col("event_date").isNotNull())
             .groupBy("building_id", "event_date")
             .agg(*[F.sum(c).alias(c) for c in ("events_received", "null_metric_events", "offline_events")]))
    recent = Window.partitionBy("building_id").orderBy(F.unix_date("event_date")).rangeBetween(1 - days, 0)
    summed = daily.select("building_id", "event_date", F.count(F.lit(1)).over(recent).alias("days_with_readings"),
                          *[F.sum(c).over(recent).alias(c) for c in ("events_received", "null_metric_events", "offline_events")])
    return summed.select("building_id", "event_date", "days_with_readings", "events_received",
                         ratio_half_up("null_metric_events", "events_received").alias("null_ratio_7d"),
                         ratio_half_up("offline_events", "events_received").alias("offline_share_7d"))


def with_archive(hourly: DataFrame, archive: DataFrame) -> DataFrame:
    """Known device-hours of both tables; an hour that is in both has the archive's mean energy."""
    rows = known_hours(archive).select(*DEVICE, "event_hour", "avg_energy_kwh", F.lit(1).alias("_first")).unionByName(
        known_hours(hourly).select(*DEVICE, "event_hour", "avg_energy_kwh", F.lit(0).alias("_first")))
    return rows.groupBy(*DEVICE, "event_hour").agg(F.max_by("avg_energy_kwh", "_first").alias("avg_energy_kwh"))


def device_energy_drift(hours: DataFrame, threshold: float = ANOMALY_Z_THRESHOLD) -> DataFrame:
    """Each device's mean hourly energy by week (from Monday, UTC), against the calendar week before.

    ``shift_score`` measures the change in standard deviations of the week before; it is NULL, like
    the change, if that week has no hours, and also if its hours do not vary.
    """
    day = utc_date("event_hour")
    weekly = (hours.groupBy(*DEVICE, F.date_sub(day, F.weekday(day)).alias("week_start"))
              .agg(F.count(F.lit(1)).alias("hours"), F.avg("avg_energy_kwh").alias("mean_energy_kwh"),
                   F.stddev_samp("avg_energy_kwh").alias("_deviation")))
    earlier = Window.partitionBy(*DEVICE).orderBy("week_start")
    last = F.lag(F.struct("week_start", "mean_energy_kwh", "_deviation")).over(earlier)
    compared = weekly.withColumn("_last", last).withColumn(
        "_last", F.when(F.date_add("_last.week_start", 7) == F.col("week_start"), F.col("_last")))
    change = F.col("mean_energy_kwh") - F.col("_last.mean_energy_kwh")
    score = F.when(F.col("_last._deviation") >= NO_SPREAD, change / F.col("_last._deviation"))
    return compared.select(*DEVICE, "week_start", "hours", "mean_energy_kwh",
                           F.col("_last.mean_energy_kwh").alias("previous_mean_energy_kwh"),
                           F.round(change, 6).alias("change_kwh"), score.alias("shift_score"),
                           flag_anomaly(score, threshold).alias("is_shifted"))


def repeated_deliveries(delivered: DataFrame, raw: DataFrame, columns: list[str]) -> DataFrame:
    """How many rows of each delivered file the raw table holds already.

    ``delivered`` has the file's name in ``file`` and the row's ``columns``. Rows are equal if all columns
    are, NULLs included, and pair off one to one. Only raw rows that some file repeats are counted, so
    raw is shuffled in full only if the deliveries are too large to be broadcast.
    """
    sent = delivered.groupBy("file", *columns).agg(F.count(F.lit(1)).alias("_sent"))
    wanted = sent.select(*columns).distinct()
    same = lambda left, right: [left[c].eqNullSafe(right[c]) for c in columns]
    held = raw.select(*columns).join(wanted, same(raw, wanted), "left_semi").groupBy(*columns).agg(
        F.count(F.lit(1)).alias("_held"))
    held = held.select("_held", *[F.col(c).alias(f"_raw_{c}") for c in columns])
    paired = sent.join(held, [F.col(c).eqNullSafe(F.col(f"_raw_{c}")) for c in columns], "left")
    found = F.sum(F.least("_sent", F.coalesce("_held", F.lit(0)))).cast("long")
    return (paired.groupBy(F.col("file").alias("source_file"))
            .agg(F.sum("_sent").cast("long").alias("delivered_rows"), found.alias("rows_in_raw"))
            .withColumn("delivery", F.when(F.col("rows_in_raw") == 0, "new")
                        .when(F.col("rows_in_raw") == F.col("delivered_rows"), "repeated").otherwise("partial")))
