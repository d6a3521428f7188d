"""Streaming jobs reach the same end state as their batch counterparts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gridlake.operators.incremental import stage_incremental
from gridlake.plans import ingest, models
from gridlake.schemas import RAW_COLUMNS, RAW_SCHEMA, STAGING_COLUMNS, STAGING_SCHEMA
from gridlake.session import Workspace
from gridlake.sources.tables import TableFolder
from gridlake.streaming import jobs as streams


def _same(a, b, cols):
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and \
        b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_stream_hourly_energy_equals_batch(spark, sf001):
    streamed = streams.stream_hourly_energy(spark, sf001)
    batch = models.device_hourly_energy(spark, sf001)
    assert _same(streamed, batch, batch.columns)


def test_stream_first_arrival_keeps_earliest_copy(spark, sf001):
    kept = streams.stream_first_arrival_dedup(spark, sf001)
    raw = TableFolder(spark, sf001).meter_readings()
    keys = ["event_id", "device_id", "timestamp"]
    first = raw.groupBy(*keys).agg(F.min("ingested_at").alias("ingested_at"))
    got = kept.select(*keys, "ingested_at")
    assert kept.count() == first.count()
    assert _same(got, first, keys + ["ingested_at"])
    assert kept.select(*RAW_COLUMNS).exceptAll(raw.select(*RAW_COLUMNS)).count() == 0


def test_stream_stage_upsert_equals_batch_by_batch_merges(spark, sf001):
    raw = TableFolder(spark, sf001).meter_readings()
    target = spark.createDataFrame([], STAGING_SCHEMA)
    ids = sorted(r[0] for r in raw.select("ingestion_batch_id").distinct().collect())
    for batch_id in ids:
        target = stage_incremental(raw.where(F.col("ingestion_batch_id") == batch_id), target)
        target = spark.createDataFrame(target.collect(), STAGING_SCHEMA)
    streamed = streams.stream_stage_upsert(spark, sf001)
    assert _same(streamed, target, STAGING_COLUMNS)


def test_stream_ingest_equals_batch_load(spark, sf001):
    streamed = streams.stream_ingest_landing(spark, sf001)
    batch = ingest.ingest_landing_files(spark, sf001)
    assert _same(streamed, batch, RAW_COLUMNS)


def test_stream_status_snapshot_keeps_one_open_version(spark, sf001):
    history = streams.stream_status_snapshot(spark, sf001)
    opened = history.where(F.col("valid_to").isNull()).groupBy("device_id").count()
    assert opened.where("count > 1").count() == 0
    assert history.groupBy("device_id", "valid_from").count().where("count > 1").count() == 0


def test_restarted_streams_neither_lose_nor_repeat(spark, sf001):
    from gridlake.session import Workspace

    tables = TableFolder(spark, sf001)
    ws = Workspace(spark, "test_stream_restart")
    first = streams.ingest_stream(spark, tables.path("landing_lines"), ws)
    count = first.count()
    again = streams.ingest_stream(spark, tables.path("landing_lines"), ws)
    assert again.count() == count

    ws2 = Workspace(spark, "test_stream_restart_staging")
    staged = streams.stage_stream(spark, tables.path("meter_readings"), ws2)
    rows = sorted(map(tuple, staged.collect()), key=str)
    again = streams.stage_stream(spark, tables.path("meter_readings"), ws2)
    assert sorted(map(tuple, again.collect()), key=str) == rows


def test_restarted_stateful_streams_keep_their_state(spark, sf001):
    from gridlake.session import Workspace

    raw_path = TableFolder(spark, sf001).path("meter_readings")
    ws = Workspace(spark, "test_restart_first_arrival")
    kept = sorted(map(tuple, streams.first_arrival_stream(spark, raw_path, ws).collect()), key=str)
    again = streams.first_arrival_stream(spark, raw_path, ws)
    assert sorted(map(tuple, again.collect()), key=str) == kept

    ws2 = Workspace(spark, "test_restart_hourly")
    hours = sorted(map(tuple, streams.hourly_stream(spark, raw_path, ws2).collect()), key=str)
    again = streams.hourly_stream(spark, raw_path, ws2)
    assert sorted(map(tuple, again.collect()), key=str) == hours


def _reading(minute, batch="20260210000000", status="online"):
    at = dt.datetime(2026, 2, 10, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    return (batch, f"D1_{minute}", "D1", "B1", at, 1.0, 20.0, status,
            dt.datetime(2026, 2, 11, tzinfo=dt.timezone.utc), "iot_energy_20260210000000-gw001.jsonl")


def test_staging_does_not_depend_on_files(spark, tmp_path):
    rows = spark.createDataFrame([_reading(m, None if m == 7 else "20260210000000") for m in range(80)], RAW_SCHEMA)
    rows.repartition(80, "timestamp").write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "many"))
    rows.coalesce(1).write.parquet(str(tmp_path / "one"))
    for name, trigger in (("one", 64), ("many", 64), ("many", 30)):
        staged = streams.stage_stream(spark, str(tmp_path / name), Workspace(spark, "files"), trigger)
        assert staged.select("event_sk").distinct().count() == staged.count() == 80


def test_one_bad_line_rejects_a_file_spread_over_the_stream(spark, tmp_path):
    good = '{"event_id": "e%d", "device_id": "D1", "timestamp": "2026-02-10T00:00:00"}'
    lines = [("bad.jsonl", i, "not json" if i == 79 else good % i) for i in range(80)] + [("good.jsonl", 0, good % 99)]
    frame = spark.createDataFrame(lines, "source_file string, line_no bigint, line string")
    frame.repartition(20).write.option("maxRecordsPerFile", 1).parquet(str(tmp_path / "lines"))
    ws = Workspace(spark, "spread")
    loaded = streams.ingest_stream(spark, str(tmp_path / "lines"), ws, 40)
    assert [r.event_id for r in loaded.collect()] == ["e99"]
