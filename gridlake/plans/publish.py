"""Publishing models as stored tables or views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from gridlake.sources.tables import read_table, register_view, write_table


def publish_table(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType,
                  partition_by: list[str] | None = None,
                  cluster_by: list[str] | None = None, dealt: bool = False) -> DataFrame:
    """Rebuild the table at ``path`` from ``df`` and return it read back in model order.

    Reading back cuts the lineage: later models start from the stored files,
    so a lost executor costs a re-read, not a recomputation from raw.
    """
    write_table(df.select(*schema.fieldNames()), path, partition_by, cluster_by, dealt=dealt)
    return read_table(spark, path, schema)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a view, storing no rows."""
    return register_view(df, name)
