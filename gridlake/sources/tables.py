"""Named tables in a folder, and partitioned table writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


class TableFolder:
    """Tables stored as ``<folder>/<name>.parquet`` (a file or a folder of files)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def meter_readings(self) -> DataFrame:
        return self.read("meter_readings")

    def landing_lines(self) -> DataFrame:
        return self.read("landing_lines")

    def staged_readings(self) -> DataFrame:
        return self.read("staged_readings")

    def status_history(self) -> DataFrame:
        return self.read("status_history")

    def run_schedule(self) -> DataFrame:
        return self.read("run_schedule")


def lay_out(df: DataFrame, partition_by: list[str] | None,
              cluster_by: list[str] | None, dealt: bool = False) -> DataFrame:
    """Bring each partition's rows together, then sort each task on the clustering columns.

    Few files per partition folder come out, instead of one from every task.
    Adaptive execution splits partitions beyond its advisory size over
    several tasks and joins small ones, without a sampling pass over ``df``. Rows that are
    ``dealt`` by partition already, as deduplicated readings are, stay in their tasks.
    """
    keys = list(partition_by or []) + list(cluster_by or [])
    if not keys:
        return df
    if partition_by and not dealt:
        df = df.hint("rebalance", *partition_by)
    return df.sortWithinPartitions(*keys)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None, mode: str = "overwrite", dealt: bool = False) -> None:
    """Write a table in full, partitioned by ``partition_by`` and clustered by ``cluster_by``.

    Sorting on the clustering columns lets Parquet min/max statistics skip
    row groups when readers filter on them. Keys are text that only a thorough compression makes smaller.
    """
    writer = lay_out(df, partition_by, cluster_by, dealt).write.mode(mode).option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``write_table`` back with its columns in model order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a model as a temporary view: nothing is stored, readers re-run the plan."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents."""
    hpath, fs = _fs(spark, path)
    fs.mkdirs(hpath)


def put_marker(spark: SparkSession, folder: str, name: str) -> None:
    """Create an empty marker file ``folder/name`` (atomic: written under a temporary name,
    then renamed)."""
    jvm = spark.sparkContext._jvm
    hfolder, fs = _fs(spark, folder)
    fs.mkdirs(hfolder)
    tmp = jvm.org.apache.hadoop.fs.Path(folder + "/." + name + ".tmp")
    fs.create(tmp, True).close()
    fs.rename(tmp, jvm.org.apache.hadoop.fs.Path(folder + "/" + name))


def list_markers(spark: SparkSession, folder: str) -> list[str]:
    """Names of the marker files in ``folder`` (temporary ones excluded)."""
    hfolder, fs = _fs(spark, folder)
    if not fs.exists(hfolder):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(hfolder)
                  if not s.getPath().getName().startswith("."))
