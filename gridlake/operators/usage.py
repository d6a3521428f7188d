"""Energy used per month, with estimates for what the meters missed, and the load to expect next week."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlake.functions.time import MICROS_PER_HOUR, utc_date
from gridlake.operators.trends import DEVICE, known_hours

READINGS_PER_HOUR = 4
ABSURD_FACTOR = 10  # an hour above so many times the typical use is taken for a faulty reading
WEEK_HOURS = 168


def hour_of_day(ts: Column | str) -> Column:
    """UTC hour of the day of a timestamp, from 0 to 23."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def device_hours_filled(hours: DataFrame) -> DataFrame:
    """Every hour from a device's first to its last: ``kwh``, and whether it is ``estimated``.

    ``hours`` has one row per device and hour. A missing hour, and one above ten times a typical use that is not
    zero, gets the typical use: the median of the device's uses at that hour of the day. Missing hours
    without one are left out. Each row opens the gap up to the device's next row, so the hours
    need no join with a calendar.
    """
    used = known_hours(hours).where(F.col("avg_energy_kwh").isNotNull()).select(
        *DEVICE, "event_hour", (READINGS_PER_HOUR * F.col("avg_energy_kwh")).alias("_use"))
    typical = used.groupBy(*DEVICE, hour_of_day(F.col("event_hour")).alias("_hour")).agg(F.median("_use").alias("_typical"))
    following = F.lead("event_hour").over(Window.partitionBy(*DEVICE).orderBy("event_hour"))
    until = F.coalesce(F.unix_micros("_next") - F.lit(MICROS_PER_HOUR), F.unix_micros("event_hour"))
    every = used.withColumn("_next", following).select(
        *DEVICE, "_use", F.posexplode(F.sequence(F.unix_micros("event_hour"), until, F.lit(MICROS_PER_HOUR))).alias("_gap", "_at"),
    ).select(*DEVICE, F.timestamp_micros("_at").alias("event_hour"), F.when(F.col("_gap") == 0, F.col("_use")).alias("_use"))
    absurd = (F.col("_typical") != 0) & (F.col("_use") > ABSURD_FACTOR * F.col("_typical"))
    return (every.withColumn("_hour", hour_of_day(F.col("event_hour"))).join(typical, [*DEVICE, "_hour"], "left")
            .withColumn("estimated", F.col("_use").isNull() | F.coalesce(absurd, F.lit(False)))
            .select(*DEVICE, "event_hour", F.when(F.col("estimated"), F.col("_typical")).otherwise(F.col("_use")).alias("kwh"),
                    "estimated")
            .where(F.col("kwh").isNotNull()))


def monthly_energy_use(hours: DataFrame) -> DataFrame:
    """Energy per building and month (UTC), its estimated part, and the hour with the largest total.

    Devices are summed up per building and hour first. Of hours with equal totals the latest is named.
    """
    estimated = F.when(F.col("estimated"), F.col("kwh")).otherwise(0.0)
    hourly = device_hours_filled(hours).groupBy("building_id", "event_hour").agg(
        F.sum("kwh").alias("kwh"), F.sum(estimated).alias("estimated_kwh"), F.count_if("estimated").alias("estimated_hours"))
    return hourly.groupBy("building_id", F.trunc(utc_date("event_hour"), "MM").alias("month")).agg(
        F.sum("kwh").alias("energy_kwh"), F.sum("estimated_kwh").alias("estimated_kwh"),
        F.sum("estimated_hours").alias("estimated_hours"), F.max(F.struct("kwh", "event_hour")).alias("_peak"),
    ).select("building_id", "month", "energy_kwh", "estimated_kwh", "estimated_hours",
             F.col("_peak.kwh").alias("peak_hour_kwh"), F.col("_peak.event_hour").alias("peak_hour"))


def forecast_week(hourly: DataFrame, start: dt.datetime, history_days: int = 28) -> DataFrame:
    """Each building's load for the 168 hours from ``start``, beside what was then measured.

    The load is the mean over the building's devices. Its forecast is the median load at that hour of the day over
    the last ``history_days`` days before ``start``, which a few faulty hours do not move; an hour of the day without
    any takes the median of the building's whole history. Hours from ``start`` on never count. Learned loads and
    forecasts are rounded, so that the order in which readings are summed up does not show.
    """
    loads = known_hours(hourly).groupBy("building_id", "event_hour").agg(F.avg("avg_energy_kwh").alias("load")).where(
        F.col("load").isNotNull())
    load = F.round("load", 12)
    begin, history = F.lit(start), loads.where(F.col("event_hour") < F.lit(start))
    recent = history.where(F.col("event_hour") >= F.lit(start - dt.timedelta(days=history_days)))
    profile = recent.groupBy("building_id", hour_of_day(F.col("event_hour")).alias("_hour")).agg(F.median(load).alias("_usual"))
    week = history.groupBy("building_id").agg(F.median(load).alias("_overall")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("_ahead")).select(
        "building_id", "_overall",
        F.timestamp_micros(F.unix_micros(begin) + F.col("_ahead") * F.lit(MICROS_PER_HOUR)).alias("event_hour"))
    measured = loads.where((F.col("event_hour") >= begin) & (F.col("event_hour") < F.lit(start + dt.timedelta(hours=WEEK_HOURS))))
    return (week.withColumn("_hour", hour_of_day(F.col("event_hour"))).join(profile, ["building_id", "_hour"], "left")
            .join(measured, ["building_id", "event_hour"], "left")
            .select("building_id", "event_hour", F.round(F.greatest(F.coalesce("_usual", "_overall"), F.lit(0.0)), 6).alias("forecast_kwh"),
                    F.col("load").alias("actual_kwh")))
