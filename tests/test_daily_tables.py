"""Daily runs on lasting tables: hand-computed days, repeats, stops and delivered files."""

import datetime as dt
import json

import pytest

from gridlake.operators.incremental import EPOCH
from gridlake.plans.daily import TelemetryTables
from gridlake.schemas import HISTORY_SCHEMA, RAW_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from gridlake.sources.landing import read_deliveries, read_landed
from tests.rows import ts


def reading(device, minute, energy=1.0, status="online", day=1, **extra):
    """One line as a gateway would send it (all values made up for the test)."""
    return json.dumps({"event_id": f"{device}_{day}_{minute}", "device_id": device, "building_id": "B",
                       "timestamp": f"2026-03-{day:02d}T10:{minute:02d}:00", "energy_consumption": energy, "temperature": 20,
                       "status": status, "ingested_at": f"2026-03-{day + 1:02d}T00:30:00+00:00"} | extra)


def deliver(inbox, day, gateway, lines, folder="."):
    path = inbox / folder
    path.mkdir(parents=True, exist_ok=True)
    (path / f"iot_energy_202603{day:02d}000000-gw{gateway}.jsonl").write_text("\n".join(lines) + "\n", newline="")


@pytest.fixture
def inbox(tmp_path):
    box = tmp_path / "inbox"
    deliver(box, 2, 1, [reading("D1", 0), reading("D1", 15, -2.0), reading("D1", 15, -2.0), reading("D2", 0, status="0")])
    deliver(box, 2, 2, [reading("D3", 0), "cut sho"])  # rejected whole
    deliver(box, 3, 1, [reading("D1", 0, 5.0, day=2), reading("D2", 0, day=2),
                        reading("D1", 0, 9.0, ingested_at="2026-03-03T00:30:00Z")])  # the last corrects day 1
    deliver(box, 3, 1, [reading("D4", 0, day=2)], "again")  # a second delivery of one name
    return str(box)


def started(spark, root):
    tables = TelemetryTables(spark, str(root))
    tables.start(*(spark.createDataFrame([], schema) for schema in (RAW_SCHEMA, STAGING_SCHEMA, HISTORY_SCHEMA)))
    return tables


def day(tables, inbox, number):
    tables.run(inbox, number, dt.date(2026, 3, number), f"202603{number:02d}000000", ts(f"2026-03-{number:02d} 02:00"))


def contents(df, columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


METRICS = ["run_id", "records_ingested", "raw_rows", "staged_rows", "history_rows"]


def test_two_days_and_a_repeated_second_day(spark, inbox, tmp_path):
    root = tmp_path / "tables"
    day(started(spark, root), inbox, 2)
    tables = TelemetryTables(spark, str(root))  # a later start continues from what is stored
    day(tables, inbox, 3)
    assert contents(tables.metrics(), METRICS) == [(2, 4, 4, 3, 2), (3, 4, 8, 6, 4)]
    hours = {(r.device_id, r.event_date.day): r.avg_energy_kwh for r in tables.model("device_hourly_energy").collect()}
    assert hours == {("D1", 1): 9.0, ("D2", 1): 1.0, ("D1", 2): 5.0, ("D2", 2): 1.0, ("D4", 2): 1.0}
    history = contents(tables.history.read(), ["device_id", "status_normalized", "valid_from", "valid_to"])
    two, three = dt.datetime(2026, 3, 2, 2), dt.datetime(2026, 3, 3, 2)
    assert history == [("D1", "online", two, None), ("D2", "offline", two, three), ("D2", "online", three, None),
                       ("D4", "online", three, None)]

    staging = contents(tables.staging(), STAGING_COLUMNS)
    day(TelemetryTables(spark, str(root)), inbox, 3)
    again = TelemetryTables(spark, str(root))
    assert contents(again.staging(), STAGING_COLUMNS) == staging
    assert contents(again.history.read(), ["device_id", "status_normalized", "valid_from", "valid_to"]) == history
    assert contents(again.metrics(), METRICS) == [(2, 4, 4, 3, 2), (3, 4, 8, 6, 4)]
    assert read_landed(spark, f"{root}/landing").count() == 4 + 3  # a second delivery of a line is landed once


def test_run_time_defaults_to_now(spark, inbox, tmp_path):
    tables = started(spark, tmp_path / "tables")
    tables.run(inbox, 2, dt.date(2026, 3, 2), "20260302000000")
    opened = tables.history.newest_valid_from()
    assert abs(dt.datetime.now(dt.timezone.utc) - opened) < dt.timedelta(minutes=10) and opened > EPOCH


def test_delivered_lines_keep_their_numbers_and_bytes(spark, tmp_path):
    lines = [f"line {i}\r carriage\x85  {'x' * (i % 50)}" for i in range(3_000)] + ["", "last"]
    deliver(tmp_path, 2, 1, lines)
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")  # several tasks read the file
    try:
        rows = read_deliveries(spark, str(tmp_path)).sort("line_no").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert [(r.line_no, r.line) for r in rows] == list(enumerate(lines, 1))
    assert {r.source_file for r in rows} == {"iot_energy_20260302000000-gw1.jsonl"}
