"""Status history jobs: the type-2 snapshot and lookups over the history.

The history is the one table that cannot be rebuilt from raw, so each
snapshot writes a complete new version to its own folder and only then
records it as current in the table's version log. A failed run leaves the
previous version current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlake.operators import history as ops
from gridlake.operators.staging import stage_events
from gridlake.plans.staging import run_as_of
from gridlake.schemas import HISTORY_COLUMNS, HISTORY_SCHEMA
from gridlake.session import Workspace, collect_instant
from gridlake.sources.tables import TableFolder, list_markers, put_marker, read_table, write_table

class HistoryStore:
    """A versioned table folder: ``v<N>/`` data folders plus a ``_log`` of committed versions.

    Readers take the highest logged version (one marker file per version,
    created atomically). A version is logged only after
    its data is fully written, so a stop mid-write is invisible. The current
    version and the newest ``valid_from`` are read once and then tracked.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self._current: tuple[int, str] | None = None
        self._newest: dt.datetime | None = None

    def _head(self) -> tuple[int, str]:
        if self._current is None:
            versions = [int(name[1:]) for name in list_markers(self.spark, self.log_path)
                        if name.startswith("v")]
            version = max(versions, default=0)
            self._current = (version, f"{self.root}/v{version}" if version else "")
        return self._current

    def current_version(self) -> int:
        return self._head()[0]

    def read(self) -> DataFrame:
        version, path = self._head()
        if version == 0:
            raise FileNotFoundError(f"no history at {self.root}")
        return read_table(self.spark, path, HISTORY_SCHEMA)

    def newest_valid_from(self) -> dt.datetime | None:
        if self._newest is None and self.current_version() > 0:
            self._newest = collect_instant(
                self.read().agg(F.max("valid_from").alias("m")), "m")
        return self._newest

    def commit(self, history: DataFrame, as_of: dt.datetime) -> DataFrame:
        """Write ``history`` as the next version, then log it as current."""
        version = self.current_version() + 1
        path = f"{self.root}/v{version}"
        write_table(history.select(*HISTORY_COLUMNS), path, cluster_by=["device_id"])
        put_marker(self.spark, self.log_path, f"v{version}")
        self._current = (version, path)
        self._newest = None
        return read_table(self.spark, path, HISTORY_SCHEMA)


def snapshot(store: HistoryStore, current: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Merge ``current`` statuses into the stored history at ``as_of`` and commit a version.

    Rejects an ``as_of`` older than the newest ``valid_from`` already recorded.
    """
    newest = store.newest_valid_from()
    if newest is not None and as_of < newest:
        raise ValueError(f"snapshot time {as_of} is older than the newest version {newest}")
    merged = ops.snapshot_scd2(store.read(), current, as_of)
    out = store.commit(merged, as_of)
    store._newest = as_of if newest is None else max(newest, as_of)
    return out


def create_history(spark: SparkSession, store: HistoryStore, history: DataFrame,
                   as_of: dt.datetime | None = None) -> DataFrame:
    """Start a history store from existing versions (copies of a version kept once)."""
    rows = history.select(*HISTORY_COLUMNS).dropDuplicates(["device_id", "valid_from"])
    return store.commit(rows, as_of or dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc))


def device_status_snapshot(spark: SparkSession, folder: str,
                           logical_date: dt.date = dt.date(2026, 2, 27)) -> DataFrame:
    """Merge each device's latest staged status into the status history at the run's time."""
    tables = TableFolder(spark, folder)
    ws = Workspace(spark, "device_status_snapshot")
    store = HistoryStore(spark, ws.path("status_history"))
    create_history(spark, store, tables.status_history())
    run = run_as_of(spark, folder, logical_date)
    current = ops.latest_device_status(stage_events(tables.meter_readings()))
    return snapshot(store, current, run["as_of"])


def device_status_current(spark: SparkSession, folder: str) -> DataFrame:
    """The open version of every device after the snapshot."""
    return ops.open_versions(device_status_snapshot(spark, folder))


def status_as_of_time(spark: SparkSession, folder: str,
                      moment: dt.datetime = dt.datetime(2026, 2, 2, 12, tzinfo=dt.timezone.utc)
                      ) -> DataFrame:
    """Each device's recorded status at 2026-02-02 12:00 UTC from the existing history."""
    return ops.status_as_of(TableFolder(spark, folder).status_history(), moment)


def offline_devices_report(spark: SparkSession, folder: str,
                           logical_date: dt.date = dt.date(2026, 2, 27)) -> DataFrame:
    """Devices whose latest status is not online, with hours since it was observed."""
    tables = TableFolder(spark, folder)
    run = run_as_of(spark, folder, logical_date)
    latest = ops.latest_device_status(stage_events(tables.meter_readings()))
    return ops.offline_devices(latest, run["as_of"])


def stream_status_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a device's normalized status, in event-time order."""
    return ops.status_transitions(stage_events(TableFolder(spark, folder).meter_readings()))


def status_flip_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily status changes per device, with drops to offline and returns to online."""
    return ops.status_flip_counts(stream_status_transitions(spark, folder))
