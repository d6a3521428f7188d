"""Data checks. Each check returns the violating rows; an empty result passes.

``run_checks`` evaluates a whole suite with one aggregation pass per table
and returns one failure count per check, so checking a large table costs one
scan instead of one scan per check.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from gridlake.config import (
    ACCEPTED_STATUSES,
    FRESHNESS_ERROR_HOURS,
    FRESHNESS_WARN_HOURS,
    MAX_NULL_RATIO,
    RECENCY_HOURS,
)
from gridlake.functions.metrics import freshness_grade
from gridlake.functions.time import hours_between, minus_hours, utc_date
from gridlake.operators.incremental import ts_literal


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def check_not_null_columns(df: DataFrame, cols: list[str], id_col: str) -> DataFrame:
    """One row per (row, column) where the column is NULL, as (id, column_name).

    One scan: each row lists the names of its NULL columns, and only rows
    with any are exploded.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    any_null = None
    for c in cols:
        term = F.col(c).isNull()
        any_null = term if any_null is None else (any_null | term)
    return (df.where(any_null)
            .select(F.col(id_col), F.explode(F.array_compact(names)).alias("column_name")))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur in more than one row, with their counts."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def count_repeated(df: DataFrame, col: str) -> DataFrame:
    """One row: how many non-NULL values of ``col`` occur in more than one row.

    Values are told apart by 96 bits of hashes, so that long keys need not be shuffled.
    """
    return (df.where(F.col(col).isNotNull()).groupBy(F.xxhash64(col), F.hash(col))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .agg(F.count_if(F.col("occurrences") > 1).alias("failures")))


def check_accepted_values(df: DataFrame, col: str, values=ACCEPTED_STATUSES) -> DataFrame:
    """Rows whose non-NULL ``col`` is not exactly one of ``values``."""
    return df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))


def check_non_negative(df: DataFrame, col: str) -> DataFrame:
    """Rows with ``col`` below zero (zero and NULL pass)."""
    return df.where(F.col(col) < 0)


def check_null_ratio(quality: DataFrame, max_ratio: float = MAX_NULL_RATIO) -> DataFrame:
    """Device-days whose rounded null ratio is strictly above ``max_ratio``."""
    return quality.where(F.col("null_ratio") > max_ratio)


def check_recent_data(df: DataFrame, as_of: dt.datetime | None = None, ts_col: str = "event_timestamp",
                      hours: float = RECENCY_HOURS) -> DataFrame:
    """One row holding the newest time when it is strictly older than ``as_of`` (default now) minus ``hours``."""
    limit = minus_hours(ts_literal(as_of), hours)
    return (df.agg(F.max(ts_col).alias("latest_event_timestamp"))
            .where(F.col("latest_event_timestamp") < limit))


def source_freshness(raw: DataFrame, runs: DataFrame, warn_hours: float = FRESHNESS_WARN_HOURS,
                     error_hours: float = FRESHNESS_ERROR_HOURS) -> DataFrame:
    """Grade, for each run, the age of the newest raw arrival at or before its ``as_of``.

    An as-of lookup that never pairs runs with all arrivals: arrivals are
    reduced to their newest time per UTC day, a running maximum over that
    one-row-per-day calendar gives the newest arrival before each day, and
    only arrivals on a run's own day are compared with its clock.
    """
    arrivals = (raw.where(F.col("ingested_at").isNotNull())
                .select("ingested_at", utc_date("ingested_at").alias("_day")).distinct())
    clocks = runs.select("run_id", "as_of", utc_date("as_of").alias("_day"))
    calendar = (arrivals.groupBy("_day").agg(F.max("ingested_at").alias("_day_max"))
                .unionByName(clocks.select("_day", F.lit(None).cast("timestamp")
                                           .alias("_day_max")))
                .groupBy("_day").agg(F.max("_day_max").alias("_day_max")))
    before = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = calendar.select("_day", F.max("_day_max").over(before).alias("_earlier"))
    same_day = (clocks.join(arrivals, ["_day"], "inner")
                .where(F.col("ingested_at") <= F.col("as_of"))
                .groupBy("run_id").agg(F.max("ingested_at").alias("_same_day")))
    latest = (clocks.join(earlier, ["_day"], "left").join(same_day, ["run_id"], "left")
              .select("run_id", "as_of",
                      F.greatest("_earlier", "_same_day").alias("latest_ingested_at")))
    age = hours_between("as_of", "latest_ingested_at")
    return latest.select("run_id", "as_of", "latest_ingested_at", age.alias("age_hours"),
                         freshness_grade(age, warn_hours, error_hours).alias("freshness"))


def building_freshness(raw: DataFrame, as_of: dt.datetime | None = None,
                       warn_hours: float = FRESHNESS_WARN_HOURS,
                       error_hours: float = FRESHNESS_ERROR_HOURS) -> DataFrame:
    """Per building, newest event and arrival known at ``as_of``, graded by arrival age."""
    at = ts_literal(as_of)
    latest = (raw.where(F.col("building_id").isNotNull() & F.col("ingested_at").isNotNull()
                        & (F.col("ingested_at") <= at))
              .groupBy("building_id")
              .agg(F.max("timestamp").alias("latest_event_timestamp"),
                   F.max("ingested_at").alias("latest_ingested_at")))
    age = hours_between(at, F.col("latest_ingested_at"))
    return latest.select("building_id", "latest_event_timestamp", "latest_ingested_at",
                         age.alias("arrival_age_hours"),
                         freshness_grade(age, warn_hours, error_hours).alias("freshness"))


@dataclass(frozen=True)
class CountCheck:
    """A check counted as ``count_if(predicate)`` over one table."""
    name: str
    table: str
    predicate: Column


def staging_checks() -> list[CountCheck]:
    """The row-level checks declared on the staging, hourly and KPI models."""
    accepted = F.col("status_normalized").isin(*ACCEPTED_STATUSES)
    return [
        CountCheck("not_null_stg_event_sk", "staging", F.col("event_sk").isNull()),
        CountCheck("not_null_stg_device_id", "staging", F.col("device_id").isNull()),
        CountCheck("not_null_stg_building_id", "staging", F.col("building_id").isNull()),
        CountCheck("not_null_stg_event_timestamp", "staging",
                   F.col("event_timestamp").isNull()),
        CountCheck("accepted_values_stg_status_normalized", "staging",
                   F.col("status_normalized").isNotNull() & ~accepted),
        CountCheck("not_null_hourly_event_hour", "hourly", F.col("event_hour").isNull()),
        CountCheck("not_null_kpi_building_id", "kpis", F.col("building_id").isNull()),
        CountCheck("not_null_kpi_event_date", "kpis", F.col("event_date").isNull()),
        CountCheck("assert_non_negative_energy", "staging", F.col("energy_consumption_kwh") < 0),
        CountCheck("assert_null_ratio_threshold", "daily_quality",
                   F.col("null_ratio") > MAX_NULL_RATIO),
    ]


CHECK_ORDER = [
    "not_null_stg_event_sk", "not_null_stg_device_id", "not_null_stg_building_id",
    "not_null_stg_event_timestamp", "unique_stg_event_sk", "accepted_values_stg_status_normalized",
    "not_null_hourly_event_hour", "not_null_kpi_building_id", "not_null_kpi_event_date",
    "assert_non_negative_energy", "assert_null_ratio_threshold", "assert_recent_data",
]


def run_checks(spark: SparkSession, tables: dict[str, DataFrame], as_of: dt.datetime | None = None,
               recency_hours: float = RECENCY_HOURS) -> DataFrame:
    """Run the twelve checks and return (check_name, failures, passed), one row per check.

    Row-level checks on one table share one aggregation; uniqueness needs a
    grouping by key; recency reads one maximum. Only twelve numbers reach the
    driver-side union, never table rows.
    """
    parts = []
    by_table: dict[str, list[CountCheck]] = {}
    for check in staging_checks():
        by_table.setdefault(check.table, []).append(check)
    limit = minus_hours(ts_literal(as_of), recency_hours)
    for table, checks in by_table.items():
        aggs = [F.count_if(c.predicate).alias(c.name) for c in checks]
        names = [c.name for c in checks]
        if table == "staging":
            newest = F.max("event_timestamp")
            aggs.append(F.when(newest < limit, F.lit(1)).otherwise(F.lit(0)).cast("long")
                        .alias("assert_recent_data"))
            names.append("assert_recent_data")
        counts = tables[table].agg(*aggs)
        stack = ", ".join(f"'{n}', `{n}`" for n in names)
        parts.append(counts.selectExpr(
            f"stack({len(names)}, {stack}) as (check_name, failures)"))
    staging = tables["staging"]
    dupes = (count_repeated(staging, "event_sk")
             .select(F.lit("unique_stg_event_sk").alias("check_name"), "failures"))
    parts.append(dupes)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("check_name", F.col("failures").cast("long").alias("failures"),
                      (F.col("failures") == 0).alias("passed"))
