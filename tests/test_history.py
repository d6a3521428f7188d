"""Type-2 status history across runs, and point-in-time lookups."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlake.operators.history import latest_readings, open_versions, status_as_of
from gridlake.plans.history import HistoryStore, create_history, snapshot
from gridlake.schemas import HISTORY_SCHEMA
from gridlake.session import Workspace
from tests.rows import  ts

CURRENT = "device_id string, building_id string, status_normalized string, observed_at timestamp"


def _current(spark, rows):
    return spark.createDataFrame(rows, CURRENT)


def test_three_runs(spark):
    ws = Workspace(spark, "test_history")
    store = HistoryStore(spark, ws.path("history"))
    create_history(spark, store, spark.createDataFrame([], HISTORY_SCHEMA))
    t1, t2, t3 = ts("2026-04-26 02:00"), ts("2026-04-27 02:00"), ts("2026-04-28 02:00")
    snapshot(store, _current(spark, [("D1", "B1", "online", t1), ("D2", "B1", "online", t1)]), t1)
    snapshot(store, _current(spark, [("D1", "B1", "offline", t2), ("D2", "B9", "online", t2),
                                     ("D3", "B1", "unknown", t2)]), t2)
    history = snapshot(store, _current(spark, [("D1", "B1", "offline", t3),
                                               ("D3", "B1", "unknown", t3)]), t3)
    rows = {(r["device_id"], r["valid_from"]): r for r in history.collect()}
    t1, t2 = t1.replace(tzinfo=None), t2.replace(tzinfo=None)
    assert len(rows) == 4
    assert rows[("D1", t1)]["valid_to"] == t2
    assert rows[("D1", t2)]["valid_to"] is None
    assert rows[("D2", t1)]["building_id"] == "B1" and rows[("D2", t1)]["valid_to"] is None
    assert open_versions(history).count() == 3
    assert store.current_version() == 4


def test_older_snapshot_time_is_rejected(spark):
    ws = Workspace(spark, "test_history_reject")
    store = HistoryStore(spark, ws.path("history"))
    t1 = ts("2026-04-26 02:00")
    rows = spark.createDataFrame([("D1", "B1", "online", t1, t1, None)], HISTORY_SCHEMA)
    create_history(spark, store, rows)
    with pytest.raises(ValueError):
        snapshot(store, _current(spark, [("D1", "B1", "offline", t1)]), ts("2026-04-25 02:00"))
    assert store.current_version() == 1


def test_status_as_of_is_half_open(spark):
    t1, t2 = ts("2026-04-26 02:00"), ts("2026-04-27 02:00")
    history = spark.createDataFrame([("D1", "B1", "online", t1, t1, t2),
                                     ("D1", "B1", "offline", t2, t2, None)], HISTORY_SCHEMA)
    assert [r["status_normalized"] for r in status_as_of(history, t2).collect()] == ["offline"]
    assert [r["status_normalized"] for r in status_as_of(history, t1).collect()] == ["online"]
    assert status_as_of(history, ts("2026-04-25 00:00")).count() == 0


def test_repeated_snapshot_time_replaces_its_version(spark):
    store = HistoryStore(spark, Workspace(spark, "test_history_repeat").path("history"))
    create_history(spark, store, spark.createDataFrame([], HISTORY_SCHEMA))
    t1, t2 = ts("2026-04-26 02:00"), ts("2026-04-27 02:00")
    snapshot(store, _current(spark, [("D1", "B1", "online", t1)]), t1)
    snapshot(store, _current(spark, [("D1", "B1", "offline", t2)]), t2)
    history = snapshot(store, _current(spark, [("D1", "B1", "unknown", t2)]), t2)
    t1, t2 = t1.replace(tzinfo=None), t2.replace(tzinfo=None)
    assert sorted((r["valid_from"], r["status_normalized"], r["valid_to"]) for r in history.collect()) == [
        (t1, "online", t2), (t2, "unknown", None)]
