"""The daily job on tables that last: each run starts from what the one before has left.

All tables lie under one folder. Raw is the sum of its loads; a load counts once it is recorded, so
one repeated after a stop is never doubled. Staging and the status history change in one
step each. Models are built anew by every run and become current together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlake.config import BATCH_FILE_PREFIX
from gridlake.operators import history as history_ops
from gridlake.plans.history import HistoryStore, create_history, snapshot
from gridlake.plans.models import ModelBuilder
from gridlake.plans.replay import StagingReplay
from gridlake.plans.runs import MODEL_NAMES, build_all_models, check_models, scheduled_runs
from gridlake.plans.staging import create_staging_table
from gridlake.schemas import ANOMALY_SCHEMA, HOURLY_SCHEMA, KPI_SCHEMA, STAGING_SCHEMA
from gridlake.session import Workspace
from gridlake.sources import landing
from gridlake.sources.tables import TableFolder, list_markers, put_marker, read_table
from gridlake.sources.versions import read_current, replace_partitions

METRICS_SCHEMA = ("run_id long, logical_date date, records_ingested long, raw_rows long, staged_rows long, "
                  "history_rows long, models_built long, checks_executed long, checks_failed long, run_status string")

MODEL_SCHEMAS = {"device_hourly_energy": HOURLY_SCHEMA, "building_energy_kpis": KPI_SCHEMA,
                 "energy_anomalies": ANOMALY_SCHEMA}


class TelemetryTables:
    """Raw, staging, status history, models and run metrics under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.history = HistoryStore(spark, f"{self.root}/status_history")
        self.replay = StagingReplay(spark, f"{self.root}/staging", f"{self.root}/_runs", lambda run: self.raw())

    def start(self, raw: DataFrame, staging: DataFrame, history: DataFrame) -> None:
        """Fill empty tables from existing ones; tables that are there already stay as they are."""
        if "start" not in self.loads():
            self._load("start", lambda path: landing.append_raw(raw, path))
        if not list_markers(self.spark, f"{self.root}/staging/_versions"):
            create_staging_table(self.spark, staging, f"{self.root}/staging")
        if self.history.current_version() == 0:
            create_history(self.spark, self.history, history)

    def loads(self) -> dict[str, tuple[str, int]]:
        """Recorded loads: the run that made each, with its folder and number of rows."""
        found = (name.split("@") for name in list_markers(self.spark, f"{self.root}/raw/_loads"))
        return {key: (folder, int(rows)) for key, folder, rows in found}

    def _load(self, key: str, append) -> int:
        folder = Workspace(self.spark, key, root=f"{self.root}/raw").root
        rows = append(folder)
        put_marker(self.spark, f"{self.root}/raw/_loads", f"{key}@{folder.rpartition('/')[2]}@{rows}")
        return rows

    def raw(self) -> DataFrame:
        """All loaded readings with their ``event_date``, by which the table is stored."""
        folders = [f"{self.root}/raw/{folder}" for folder, rows in self.loads().values() if rows]
        found = self.spark.createDataFrame([], landing.RAW_TABLE_SCHEMA)
        for folder in folders:
            found = found.unionByName(self.spark.read.schema(landing.RAW_TABLE_SCHEMA).parquet(folder))
        return found

    def staging(self) -> DataFrame:
        return read_current(self.spark, f"{self.root}/staging", STAGING_SCHEMA)

    def model(self, name: str) -> DataFrame:
        """A model as the last run that built all models has left it."""
        builds = list_markers(self.spark, f"{self.root}/models/_built")
        if not builds:
            raise FileNotFoundError(f"no run has built models under {self.root}")
        return read_table(self.spark, f"{self.root}/models/{builds[-1].partition('@')[2]}/{name}", MODEL_SCHEMAS[name])

    def metrics(self) -> DataFrame:
        """One row per run, as last reported."""
        schema = self.spark.createDataFrame([], METRICS_SCHEMA).schema
        return read_current(self.spark, f"{self.root}/run_metrics", schema)

    def ingest(self, run_key: str, inbox: str, batch_id: str) -> int:
        """Load the batch's files from ``inbox``, unless this run has done so; the number of rows loaded.

        Files with a malformed line are left out whole. The others are landed for replay and appended to raw.
        """
        done = self.loads()
        if run_key in done:
            return done[run_key][1]
        lines = landing.read_deliveries(self.spark, inbox, f"{BATCH_FILE_PREFIX}{batch_id}*.jsonl")
        return self._load(run_key, lambda path: landing.ingest(self.spark, lines, path, f"{self.root}/landing")["count"])

    def build(self, run_key: str) -> dict:
        """Build every model from staging; readers see the new ones once all are stored."""
        ws = Workspace(self.spark, run_key, root=f"{self.root}/models")
        models = build_all_models(self.spark, ModelBuilder(self.spark, ws), self.staging())
        built = f"{self.root}/models/_built"
        put_marker(self.spark, built, f"{len(list_markers(self.spark, built)):08d}@{ws.root.rpartition('/')[2]}")
        return models

    def run(self, inbox: str, run_id: int, logical_date: dt.date, batch_id: str, as_of: dt.datetime | None = None) -> None:
        """One daily run: load, stage, build, snapshot statuses, check, then store the run's metrics.

        ``as_of`` is the run's clock, by default the current time. Tables stay as they are when checks
        fail. A run that stopped can be repeated and continues; repeating a finished run loads nothing
        again and leaves staging and history as they are.
        """
        as_of, key = as_of or dt.datetime.now(dt.timezone.utc), f"run-{run_id}"
        ingested = self.ingest(key, inbox, batch_id)
        self.replay.apply({"run_key": key})
        models = self.build(key)
        newest = self.history.newest_valid_from()
        if newest is None or as_of >= newest:  # else an old run is repeated after later ones
            snapshot(self.history, history_ops.latest_device_status(self.staging()), as_of)
        checked = check_models(self.spark, models, as_of).collect()  # twelve rows
        failed = sum(1 for row in checked if row["failures"] > 0)
        row = (run_id, logical_date, ingested, self.raw().count(), self.staging().count(), self.history.read().count(),
               len(MODEL_NAMES), len(checked), failed, "failed" if failed else "success")
        replace_partitions(self.spark.createDataFrame([row], METRICS_SCHEMA), f"{self.root}/run_metrics", "run_id")


def run_calendar(spark: SparkSession, folder: str, root: str, inbox: str, first: dt.date, last: dt.date) -> DataFrame:
    """Run the scheduled days from ``first`` to ``last`` on the tables under ``root``; one row per run.

    Tables that do not exist yet start as the readings, staging and history of ``folder``. Each
    run loads its own batch's files from ``inbox``.
    """
    given, tables = TableFolder(spark, folder), TelemetryTables(spark, root)
    tables.start(given.meter_readings(), given.staged_readings(), given.status_history())
    runs = scheduled_runs(spark, folder, first, last)
    for run in runs:
        tables.run(inbox, run["run_id"], run["logical_date"], run["batch_id"], run["as_of"])
    return tables.metrics().where(F.col("run_id").isin([run["run_id"] for run in runs])).select(
        "run_id", "logical_date", "records_ingested", "raw_rows", "staged_rows", "history_rows", "checks_failed",
        "run_status")
