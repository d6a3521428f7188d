"""Device status: latest status, type-2 history, point-in-time lookups and transitions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from gridlake.functions.time import hours_between, utc_date
from gridlake.operators.incremental import ts_literal
from gridlake.schemas import HISTORY_COLUMNS


def latest_readings(staged: DataFrame) -> DataFrame:
    """Per device (NULL ids form one group): its newest reading's time, arrival, key,
    building and status.

    Ranked by event time (NULL last), then arrival, then the greatest key.
    Written as a ``max`` over a struct whose field order is that ranking
    (NULL fields compare lowest, so they rank last): Spark pre-aggregates it
    in every task, so even a device holding a large share of the readings
    sends one row per task through the shuffle.
    """
    newest = F.max(F.struct(
        F.col("event_timestamp"), F.col("ingested_at"), F.col("event_sk"),
        F.col("building_id"), F.col("status_normalized"))).alias("_newest")
    return (staged.groupBy("device_id").agg(newest)
            .select("device_id", "_newest.building_id", "_newest.status_normalized",
                    "_newest.event_timestamp", "_newest.ingested_at", "_newest.event_sk"))


def latest_device_status(staged: DataFrame) -> DataFrame:
    """One row per device: its newest reading's building and status, observed at its time."""
    return latest_readings(staged).select(
        "device_id", "building_id", "status_normalized",
        F.col("event_timestamp").alias("observed_at"))


def snapshot_scd2(history: DataFrame, current: DataFrame, as_of: dt.datetime,
                  key: str = "device_id", check_col: str = "status_normalized") -> DataFrame:
    """Merge the current status per key into a type-2 history at ``as_of``.

    A key without an open version opens one; a key whose open version has a
    different status (NULL-safe) closes it at ``as_of`` and opens a new one,
    or replaces it when it was itself opened at ``as_of``;
    anything else, and every key absent from ``current``, stays as it is.
    Copies of a history row (same key and ``valid_from``) are kept once.
    """
    as_of_lit = ts_literal(as_of)
    hist = history.select(*HISTORY_COLUMNS).dropDuplicates([key, "valid_from"])
    current = current.where(F.col(key).isNotNull())
    open_versions = hist.where(F.col("valid_to").isNull()).select(
        key, F.col(check_col).alias("_open_status"), F.lit(True).alias("_has_open"))
    compared = current.join(open_versions, [key], "left")
    changed = compared.where(
        F.col("_has_open").isNull() | ~F.col(check_col).eqNullSafe(F.col("_open_status")))
    opened = changed.select(key, "building_id", check_col, "observed_at",
                            as_of_lit.alias("valid_from"),
                            F.lit(None).cast("timestamp").alias("valid_to"))
    closing = changed.where(F.col("_has_open").isNotNull()).select(
        key, F.lit(True).alias("_close"))
    replaced = F.col("_close") & F.col("valid_to").isNull() & (F.col("valid_from") == as_of_lit)
    kept = (hist.join(closing, [key], "left")
            .where(~F.coalesce(replaced, F.lit(False)))
            .withColumn("valid_to", F.when(F.col("_close") & F.col("valid_to").isNull(),
                                           as_of_lit).otherwise(F.col("valid_to")))
            .select(*HISTORY_COLUMNS))
    return kept.unionByName(opened.select(*HISTORY_COLUMNS))


def open_versions(history: DataFrame) -> DataFrame:
    """The current (open) version of each device."""
    return (history.where(F.col("valid_to").isNull())
            .select("device_id", "building_id", "status_normalized", "observed_at", "valid_from"))


def status_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """Each device's version valid at ``moment`` (half-open ``[valid_from, valid_to)``).

    Should a damaged history hold two versions of a device valid at once,
    the one opened last is taken.
    """
    t = ts_literal(moment)
    valid = history.where((F.col("valid_from") <= t)
                          & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    newest = F.max(F.struct("valid_from", "building_id", "status_normalized")).alias("_v")
    return (valid.groupBy("device_id").agg(newest)
            .select("device_id", "_v.building_id", "_v.status_normalized", "_v.valid_from"))


def status_transitions(staged: DataFrame) -> DataFrame:
    """Every change of a device's status in event-time order (arrival, then key, break ties).

    Work is split by device and UTC day, so a device with a very large share
    of the readings is still spread over many tasks: ``lag`` runs inside each
    (device, day), and the first reading of a day takes the status of the
    device's last reading on its previous reporting day, found from a small
    per-day summary.
    """
    order = ["event_timestamp", "ingested_at", "event_sk"]
    rows = (staged.where(F.col("device_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .select("device_id", "event_sk", "event_timestamp", "ingested_at",
                    "status_normalized", utc_date("event_timestamp").alias("_day")))
    in_day = Window.partitionBy("device_id", "_day").orderBy(*order)
    marked = rows.select("*", F.lag("status_normalized").over(in_day).alias("_prev"),
                         (F.row_number().over(in_day) == 1).alias("_first"))
    last_of_day = (rows.groupBy("device_id", "_day")
                   .agg(F.max(F.struct(*order, "status_normalized")).alias("_last")))
    by_day = Window.partitionBy("device_id").orderBy("_day")
    carried = last_of_day.select(
        "device_id", "_day",
        F.lag(F.col("_last.status_normalized")).over(by_day).alias("_carried"),
        (F.row_number().over(by_day) == 1).alias("_first_day"))
    joined = marked.join(carried, ["device_id", "_day"], "left")
    from_status = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_prev"))
    has_previous = ~(F.col("_first") & F.col("_first_day"))
    out = joined.select("device_id", "event_sk", "event_timestamp",
                        from_status.alias("from_status"),
                        F.col("status_normalized").alias("to_status"),
                        has_previous.alias("_has_prev"))
    return (out.where(F.col("_has_prev")
                      & ~F.col("from_status").eqNullSafe(F.col("to_status")))
            .drop("_has_prev"))


def status_flip_counts(transitions: DataFrame) -> DataFrame:
    """Per device and UTC date: transitions, drops to offline and returns to online."""
    return (transitions.groupBy("device_id", utc_date("event_timestamp").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("transitions"),
                 F.count_if(F.col("to_status") == "offline").alias("to_offline"),
                 F.count_if(F.col("to_status") == "online").alias("to_online")))


def offline_devices(latest: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Devices whose latest status is not online, with the hours since it was observed."""
    return (latest.where(F.col("device_id").isNotNull()
                         & ~F.col("status_normalized").eqNullSafe(F.lit("online")))
            .select("device_id", "building_id", "status_normalized", "observed_at",
                    hours_between(ts_literal(as_of), F.col("observed_at"))
                    .alias("hours_since_observed")))
