"""Stored steps of the corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gridlake.session import materialize

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back.

    The shuffle files behind it are no longer needed then, and are removed at once, so that
    a job of many steps takes no more disk than its largest.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEANUP, "false")
    conf.set(CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(CLEANUP, before)
