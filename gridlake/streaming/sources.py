"""Stream sources and the run helper shared by the streaming jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlake.plans.replay import RunLog
from gridlake.session import Workspace
from gridlake.sources.tables import path_exists


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_parquet(spark: SparkSession, path: str, schema: T.StructType,
                   files_per_trigger: int = 64) -> DataFrame:
    """Parquet files arriving under ``path`` as a stream with a fixed schema.

    A file stream watches a folder; a path naming one file is read through a
    one-file glob, whose base is the file's folder.
    """
    source = path
    if path_exists(spark, path) and _is_file(spark, path):
        source = path[:-1] + "[" + path[-1] + "]"
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source))


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything that has arrived, one ``foreachBatch`` call per micro-batch, then stop."""
    query = (stream.writeStream
             .foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


class Arrivals:
    """Everything a stream has delivered, stored part by part under ``ws``.

    How input files fall into micro-batches says nothing about which rows belong
    together, so a job that acts on whole deliveries first collects all that has arrived.
    Each micro-batch has its own folder, which a repeat after a stop replaces.
    ``log`` records what the job has done with the parts.
    """

    def __init__(self, spark: SparkSession, ws: Workspace, schema: T.StructType):
        self.spark, self.ws, self.schema = spark, ws, schema
        self.parts = RunLog(spark, ws.path("_arrived", "_parts"))
        self.log = RunLog(spark, ws.path("_applied"))

    def collect(self, stream: DataFrame) -> None:
        """Store what the stream has to deliver now."""
        def keep(batch: DataFrame, batch_id: int) -> None:
            if str(batch_id) not in self.parts.completed():
                batch.write.mode("overwrite").parquet(self.ws.path("_arrived", f"part-{batch_id}"))
                self.parts.record(str(batch_id), "completed")

        run_available(stream, keep, self.ws.path("_checkpoint"))

    def finished(self) -> int:
        """The last part that the job is done with; -1 if there is none."""
        return max((int(k[4:].partition("@")[0]) for k in self.log.completed() if k.startswith("all-")), default=-1)

    def pending(self) -> tuple[DataFrame | None, int]:
        """Rows of all parts after the last finished one, with their ``_part``, and the newest part."""
        parts = sorted(n for n in map(int, self.parts.completed()) if n > self.finished())
        read = [self.spark.read.schema(self.schema).parquet(self.ws.path("_arrived", f"part-{n}"))
                .withColumn("_part", F.lit(n)) for n in parts]
        return (reduce(DataFrame.unionByName, read), parts[-1]) if parts else (None, -1)

    def finish(self, part: int, result: str = "") -> None:
        """Record in one step that the job is done with all parts so far, and the folder it made of them."""
        self.log.record(f"all-{part}@{result}", "completed")

    def results(self) -> list[str]:
        """Folders that finished parts were made into."""
        return [k.partition("@")[2] for k in self.log.completed() if k.startswith("all-") and k.partition("@")[2]]
