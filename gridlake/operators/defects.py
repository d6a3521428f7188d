"""Defect injection: dirty any table repeatably, to test a pipeline against it.

Selection is a pure function of a row's identifying values, the copy number
(the row's rank among rows of one identity), the seed and a per-operator salt,
hashed with MD5. It therefore repeats under any partitioning or row order,
and needs no sampling pass: each row decides for itself in its own task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from gridlake.config import (
    DEFAULT_SEED,
    DUPLICATE_RATIO,
    LATE_SHIFT_HOURS,
    LATE_SHIFT_RATIO,
    NEGATIVE_ENERGY_RATIO,
    NULL_METRIC_RATIO,
)
from gridlake.functions.time import MICROS_PER_HOUR
from gridlake.schemas import RAW_COLUMNS

IDENTITY_COLUMNS = ("event_id", "device_id", "timestamp", "ingested_at")

_TWO_POW_60 = float(2 ** 60)


def _text(c: str) -> Column:
    col = F.col(c)
    return F.coalesce(col.cast("string") if c not in ("timestamp", "ingested_at")
                      else F.unix_micros(col).cast("string"), F.lit("<null>"))


def unit_hash(salt: str, seed: int, cols: tuple[str, ...], copy_col: str = "_copy_no") -> Column:
    """A repeatable uniform number in [0, 1) from the row's values, copy number, seed and salt."""
    text = F.concat_ws("|", F.lit(f"{salt}:{seed}"), *[_text(c) for c in cols],
                       F.col(copy_col).cast("string"))
    digest = F.md5(text)
    # First 15 hex digits = 60 bits: exact in a long, uniform in [0, 2^60).
    bits = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
    return bits.cast("double") / F.lit(_TWO_POW_60)


def with_copy_number(df: DataFrame, cols: tuple[str, ...] = IDENTITY_COLUMNS) -> DataFrame:
    """Number the copies of each row 1..k, so copies are selected independently.

    Rows are copies when they agree in ``cols``, whatever their other values. Fully identical rows
    are counted first (in each task, before the shuffle), then every distinct row takes the
    numbers after those of the distinct rows before it, and is expanded again.
    """
    if "_copy_no" in df.columns:
        return df
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_k"))
    others = [c for c in df.columns if c not in cols] or list(cols)
    before = Window.partitionBy(*cols).orderBy(*others).rowsBetween(Window.unboundedPreceding, -1)
    first = F.coalesce(F.sum("_k").over(before), F.lit(0)) + 1
    return counted.withColumn("_first", first).select(
        *df.columns, F.explode(F.sequence(F.col("_first"), F.col("_first") + F.col("_k") - 1)).alias("_copy_no"))


def inject_duplicates(df: DataFrame, ratio: float = DUPLICATE_RATIO, seed: int = DEFAULT_SEED,
                      cols: tuple[str, ...] = IDENTITY_COLUMNS) -> DataFrame:
    """Append one exact copy of each selected row (about ``ratio`` of the rows)."""
    numbered = with_copy_number(df, cols)
    picked = numbered.where(unit_hash("duplicate", seed, cols) < ratio)
    return df.unionByName(picked.drop("_copy_no"))


def inject_null_metrics(df: DataFrame, ratio: float = NULL_METRIC_RATIO, seed: int = DEFAULT_SEED,
                        cols: tuple[str, ...] = IDENTITY_COLUMNS) -> DataFrame:
    """Null energy or temperature (equal odds, by a second hash) in about ``ratio`` of rows."""
    numbered = with_copy_number(df, cols)
    picked = unit_hash("null_metric", seed, cols) < ratio
    energy_side = unit_hash("null_metric_side", seed, cols) < 0.5
    return (numbered
            .withColumn("energy_consumption",
                        F.when(picked & energy_side, F.lit(None).cast("double"))
                        .otherwise(F.col("energy_consumption")))
            .withColumn("temperature",
                        F.when(picked & ~energy_side, F.lit(None).cast("double"))
                        .otherwise(F.col("temperature")))
            .select(*df.columns))


def inject_negative_energy(df: DataFrame, ratio: float = NEGATIVE_ENERGY_RATIO,
                           seed: int = DEFAULT_SEED,
                           cols: tuple[str, ...] = IDENTITY_COLUMNS) -> DataFrame:
    """Replace energy with a value from -3.0 to -0.1 (3 places) in about ``ratio`` of rows."""
    numbered = with_copy_number(df, cols)
    picked = unit_hash("negative", seed, cols) < ratio
    # 2901 evenly spaced values -3.000 .. -0.100 in steps of 0.001
    step = F.floor(unit_hash("negative_value", seed, cols) * F.lit(2901)).cast("long")
    value = (F.lit(-3000) + step).cast("double") / F.lit(1000.0)
    return (numbered
            .withColumn("energy_consumption",
                        F.when(picked, value).otherwise(F.col("energy_consumption")))
            .select(*df.columns))


def inject_late_shift(df: DataFrame, ratio: float = LATE_SHIFT_RATIO,
                      hours: float = LATE_SHIFT_HOURS, seed: int = DEFAULT_SEED,
                      cols: tuple[str, ...] = IDENTITY_COLUMNS) -> DataFrame:
    """Move event time back ``hours`` in about ``ratio`` of rows; ids and arrival stay."""
    numbered = with_copy_number(df, cols)
    picked = unit_hash("late", seed, cols) < ratio
    shifted = F.timestamp_micros(F.unix_micros("timestamp") - F.lit(int(hours * MICROS_PER_HOUR)))
    return (numbered
            .withColumn("timestamp", F.when(picked, shifted).otherwise(F.col("timestamp")))
            .select(*df.columns))


def inject_all_defects(df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Duplicates, then nulls, negatives and late shifts, each on the previous output.

    Copies are numbered once and keep their number through all steps; an appended copy
    takes its row's negative number.
    """
    numbered = with_copy_number(df)
    copies = numbered.where(unit_hash("duplicate", seed, IDENTITY_COLUMNS) < DUPLICATE_RATIO)
    out = numbered.unionByName(copies.withColumn("_copy_no", -F.col("_copy_no")))
    out = inject_null_metrics(out, seed=seed)
    out = inject_negative_energy(out, seed=seed)
    return inject_late_shift(out, seed=seed).select(*RAW_COLUMNS)
