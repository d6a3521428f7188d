"""Spark session and shared work folders.

Jobs that persist intermediate tables write them under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a cluster), so a
lost executor never takes a needed input with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "gridlake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs rely on (UTC clock, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for persisted intermediates, from ``spark.checkpoint.dir``.

    A cluster must name it. A local-mode session without one (a single
    machine, as in tests) gets a fresh temporary folder as its checkpoint
    folder (the setting itself is fixed once the session runs).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: point it at a folder every executor can reach")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gridlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


class Workspace:
    """A fresh folder per job run under the shared root; tables are subfolders of it."""

    def __init__(self, spark: SparkSession, label: str, root: str | None = None):
        self.spark = spark
        base = shared_root(spark) + "/gridlake"
        if root:
            base = root.rstrip("/")
        self.root = f"{base}/{label}-{uuid.uuid4().hex[:12]}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])


def collect_instant(df, col: str):
    """Collect one timestamp value as an aware UTC datetime (None when NULL or absent).

    Goes through epoch microseconds so the result does not depend on the
    session or Python time zone.
    """
    import datetime as dt

    from pyspark.sql import functions as F

    row = df.select(F.unix_micros(F.col(col)).alias("_m")).first()
    if row is None or row["_m"] is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=row["_m"])


def materialize(df):
    """Write ``df`` to a fresh folder of the shared root now and return it read back.

    Cuts the lineage in one job: later stages re-read the stored Parquet rows
    instead of recomputing them, and a lost executor costs a re-read only.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/gridlake/_stored/{uuid.uuid4().hex}"
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
