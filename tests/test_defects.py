"""Defect injection: counts within bounds, exact round trips and repeatability."""

import math
from collections import Counter

import pytest

from gridlake.operators import defects
from gridlake.schemas import RAW_COLUMNS
from gridlake.sources.tables import TableFolder


def _bound(n, r):
    return 5 * math.sqrt(n * r * (1 - r)) + 1


def _rows(df):
    return Counter(tuple(r) for r in df.select(*RAW_COLUMNS).collect())


@pytest.fixture(scope="module")
def raw(spark, sf001):
    df = TableFolder(spark, sf001).meter_readings().cache()
    yield df
    df.unpersist()


def test_duplicates_round_trip_and_count(raw):
    before = _rows(raw)
    out = defects.inject_duplicates(raw)
    after = _rows(out)
    extra = after - before
    assert before - after == Counter()
    k = sum(extra.values())
    n = sum(before.values())
    assert abs(k - 0.03 * n) <= _bound(n, 0.03)
    assert _rows(defects.inject_duplicates(raw.repartition(3))) == after


def test_null_metrics_change_one_column(raw):
    out = defects.inject_null_metrics(raw)
    before, after = _rows(raw), _rows(out)
    assert sum(after.values()) == sum(before.values())
    idx_e, idx_t = RAW_COLUMNS.index("energy_consumption"), RAW_COLUMNS.index("temperature")
    changed = after - before
    for row in changed:
        assert row[idx_e] is None or row[idx_t] is None
    rest = Counter({tuple(v for i, v in enumerate(r) if i not in (idx_e, idx_t)): c
                    for r, c in before.items()})
    rest_after = Counter()
    for r, c in after.items():
        rest_after[tuple(v for i, v in enumerate(r) if i not in (idx_e, idx_t))] += c
    rest_before = Counter()
    for r, c in before.items():
        rest_before[tuple(v for i, v in enumerate(r) if i not in (idx_e, idx_t))] += c
    assert rest_after == rest_before and rest
    n = sum(before.values())
    assert sum(changed.values()) <= 0.02 * n + _bound(n, 0.02)
    assert _rows(defects.inject_null_metrics(raw.repartition(5))) == after


def test_negative_energy_values(raw):
    out = defects.inject_negative_energy(raw)
    before, after = _rows(raw), _rows(out)
    idx = RAW_COLUMNS.index("energy_consumption")
    changed = after - before
    for row in changed:
        v = row[idx]
        assert -3.0 <= v <= -0.1 and round(v, 3) == v
    n = sum(before.values())
    assert abs(sum(changed.values()) - 0.02 * n) <= _bound(n, 0.02)


def test_late_shift_moves_time_back_six_hours(raw):
    import datetime as dt

    out = defects.inject_late_shift(raw)
    before, after = _rows(raw), _rows(out)
    idx = RAW_COLUMNS.index("timestamp")
    gone, new = before - after, after - before
    shifted = Counter()
    for row, c in gone.items():
        moved = list(row)
        moved[idx] = row[idx] - dt.timedelta(hours=6)
        shifted[tuple(moved)] += c
    assert shifted == new
    n = sum(before.values())
    assert abs(sum(new.values()) - 0.05 * n) <= _bound(n, 0.05)


def test_all_defects_repeatable(raw):
    first = _rows(defects.inject_all_defects(raw))
    again = _rows(defects.inject_all_defects(raw.repartition(4)))
    assert first == again
    assert sum(first.values()) > raw.count()


def test_copies_that_differ_in_energy_get_their_own_numbers(spark):
    from gridlake.operators.defects import with_copy_number

    rows = spark.sql("select 'e' event_id, 'd' device_id, timestamp'2026-02-01' timestamp, timestamp'2026-02-02' ingested_at, "
                     "explode(array(1.0D, 2.0D, 2.0D, null)) energy_consumption")
    assert sorted(r._copy_no for r in with_copy_number(rows).collect()) == [1, 2, 3, 4]
