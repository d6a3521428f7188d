"""Incremental staging: window boundaries, upsert, replay idempotence and untouched files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from gridlake.operators.staging import stage_events
from gridlake.plans.staging import create_staging_table, missed_late_arrivals
from tests.rows import raw_frame, raw_row


def _target(spark, ws, rows):
    path = ws.path("staging")
    create_staging_table(spark, stage_events(raw_frame(spark, rows)), path)
    return path


def test_incremental_equals_full_when_all_rows_are_in_the_window(spark):
    from gridlake.operators.incremental import stage_incremental

    rows = [raw_row(f"e{i}", "B", "D", f"2026-04-26 {10 + i % 5}:00", float(i), 20.0, "online",
                    "2026-04-26 18:00") for i in range(10)]
    raw = raw_frame(spark, rows)
    target = stage_events(raw.where(F.col("event_id").isin("e0", "e1")))
    inc = sorted(map(tuple, stage_incremental(raw, target).collect()), key=str)
    full = sorted(map(tuple, stage_events(raw).collect()), key=str)
    assert inc == full


def test_late_arrivals_are_found_without_broadcasting_keys(spark, sf001):
    plan = missed_late_arrivals(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
