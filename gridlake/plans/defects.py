"""Defect-injection jobs: dirty the raw readings repeatably (seed 42)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlake.operators import defects
from gridlake.sources.tables import TableFolder


def inject_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings plus exact copies of about three percent of them."""
    return defects.inject_duplicates(TableFolder(spark, folder).meter_readings())


def inject_null_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with energy or temperature nulled in about two percent of rows."""
    return defects.inject_null_metrics(TableFolder(spark, folder).meter_readings())


def inject_negative_energy(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with negative energy in about two percent of rows."""
    return defects.inject_negative_energy(TableFolder(spark, folder).meter_readings())


def inject_late_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings with event time moved back six hours in about five percent of rows."""
    return defects.inject_late_shift(TableFolder(spark, folder).meter_readings())


def inject_all_defects(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicates, nulls, negatives and late shifts applied in that order."""
    return defects.inject_all_defects(TableFolder(spark, folder).meter_readings())
