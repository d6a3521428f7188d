"""Staging: deduplicate raw readings and clean them into the staging model.

Raw rows are shuffled once: by event date and a share of the device hours, so that the
deduplication finds all copies of a reading in one task and the result can be stored by date
without a second shuffle. A device's readings of one hour are stored together, so that hourly rollups
shuffle one row per hour instead of each reading. Device hours spread evenly even when one building holds a
large share of the readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlake.functions.keys import event_key
from gridlake.functions.metrics import flag_any_null, flag_negative, null_if_negative
from gridlake.functions.status import normalize_status
from gridlake.functions.time import utc_date, utc_hour
from gridlake.schemas import STAGING_COLUMNS

#: Shares into which the device hours of one event date are dealt; a date is stored in at most so many files.
SHARES = 32

DEDUP_KEYS = ("event_id", "device_id", "timestamp")

# Latest arrival wins; copies that arrived together are ranked by value so the
# outcome never depends on row order. NULLs rank last.
DEDUP_ORDER = ("ingested_at", "energy_consumption", "temperature", "status",
               "building_id", "ingestion_batch_id", "source_file")


def dedup_latest(raw: DataFrame, keys: tuple[str, ...] = DEDUP_KEYS,
                 order_by: tuple[str, ...] = DEDUP_ORDER) -> DataFrame:
    """Keep one row per key: the first by ``order_by``, each descending with NULLs last."""
    return first_per_key(raw, keys, [F.col(c).desc_nulls_last() for c in order_by])


def first_per_key(raw: DataFrame, keys: tuple[str, ...], order: list[Column]) -> DataFrame:
    """The first row of each key in the given order.

    NULL key values group together. Rows are dealt before the window: otherwise Spark sorts
    them before the shuffle as well, which spills, as compressed readings make tasks of many million rows.
    ``device_id`` and ``timestamp`` must be among the keys, as they decide where a row goes.
    """
    dealt = {"_date": utc_date("timestamp"), "_share": F.pmod(F.xxhash64("device_id", utc_hour("timestamp")), F.lit(SHARES))}
    w = Window.partitionBy(*dealt, *keys).orderBy(*order)
    return (raw.withColumns(dealt).repartition(*dealt)
               .withColumn("_rank", F.row_number().over(w))
               .where(F.col("_rank") == 1)
               .drop("_rank", *dealt))


def clean_readings(deduped: DataFrame) -> DataFrame:
    """Rename, derive and clean the columns of deduplicated raw rows into the staging model."""
    return deduped.select(
        event_key().alias("event_sk"),
        "ingestion_batch_id",
        "event_id",
        "device_id",
        "building_id",
        F.col("timestamp").alias("event_timestamp"),
        utc_date("timestamp").alias("event_date"),
        null_if_negative("energy_consumption").alias("energy_consumption_kwh"),
        F.col("temperature").alias("temperature_celsius"),
        normalize_status("status").alias("status_normalized"),
        "ingested_at",
        "source_file",
        flag_negative("energy_consumption").alias("had_negative_energy"),
        flag_any_null("energy_consumption", "temperature").alias("had_null_metric"),
    )


def stage_events(raw: DataFrame) -> DataFrame:
    """Full build of staging from raw readings: deduplicate, then clean."""
    return clean_readings(dedup_latest(raw)).select(*STAGING_COLUMNS)


def valid_readings(staged: DataFrame) -> DataFrame:
    """Staged rows whose cleaned energy is present."""
    return staged.where(F.col("energy_consumption_kwh").isNotNull())
