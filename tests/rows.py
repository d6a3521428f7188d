"""Builders for small raw tables used by the unit tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from gridlake.schemas import RAW_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """An aware UTC datetime from 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def raw_row(event_id, building, device, event_time, energy, temperature, status, arrived,
            batch="20260426000000", source="iot_energy_20260426000000.jsonl"):
    return (batch, event_id, device, building, None if event_time is None else ts(event_time),
            energy, temperature, status, ts(arrived), source)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
