"""Monthly use against hand-computed values and reference SQL; forecasts against last week's load."""

import datetime as dt
from statistics import median

from gridlake.operators import rollups, usage
from gridlake.plans import models, usage as jobs, usage_sql
from tests.compare import assert_same, duck
from tests.rows import ts

HOURS = "building_id string, device_id string, event_hour timestamp, avg_energy_kwh double"


def test_monthly_use_matches_reference_sql(spark, tables):
    assert_same(jobs.monthly_energy_use(spark, tables), duck(tables), usage_sql.MONTHLY_USE_SQL, key=[0, 1])


def test_missing_and_absurd_hours_get_the_typical_use(spark):
    at = lambda day, hour: ts(f"2026-{day} {hour:02d}:00")
    rows = [("B", "D", at("01-30", 5), 1.0), ("B", "D", at("01-31", 5), 2.0), ("B", "D", at("02-01", 5), 3.0),
            ("B", "D", at("02-02", 5), 100.0),  # typical use at 5: 4 * 2.5
            ("B", "E", at("02-02", 5), 0.5), ("B", None, at("02-02", 5), 9.0), ("C", "D", at("02-02", 5), 0.0)]
    found = {(r.building_id, r.month.month): tuple(r)[2:] for r in
             usage.monthly_energy_use(spark.createDataFrame(rows, HOURS)).collect()}
    assert found == {
        ("B", 1): (12.0, 0.0, 0, 8.0, dt.datetime(2026, 1, 31, 5)),  # hours of the day without any use stay out
        ("B", 2): (24.0, 10.0, 1, 12.0, dt.datetime(2026, 2, 2, 5)),
        ("C", 2): (0.0, 0.0, 0, 0.0, dt.datetime(2026, 2, 2, 5))}


def test_forecast_beats_last_week_and_ignores_what_comes_later(spark, tables):
    rows = jobs.building_energy_forecast(spark, tables).collect()
    assert len(rows) == len({(r.building_id, r.event_hour) for r in rows}) == 168 * len({r.building_id for r in rows}) > 0
    assert all(r.forecast_kwh >= 0 for r in rows)
    hourly = rollups.device_hourly_energy(models.full_staging(spark, tables)).cache()
    start = ts("2026-02-20 00:00")
    before = usage.forecast_week(hourly, start - dt.timedelta(days=7)).collect()
    last = {(r.building_id, r.event_hour + dt.timedelta(days=7)): r.actual_kwh for r in before}
    both = [(r, last.get((r.building_id, r.event_hour))) for r in rows if r.actual_kwh is not None]
    both = [(r, x) for r, x in both if x is not None]
    assert median(abs(r.forecast_kwh - r.actual_kwh) for r, _ in both) <= 0.9 * median(abs(x - r.actual_kwh) for r, x in both)
    earlier = usage.forecast_week(hourly.where(hourly.event_hour < start), start).collect()
    assert {(r.building_id, r.event_hour): r.forecast_kwh for r in earlier} == {
        (r.building_id, r.event_hour): r.forecast_kwh for r in rows}
    assert all(r.actual_kwh is None for r in earlier)


def test_forecast_without_that_hour_of_day(spark):
    rows = [("B", "D", ts("2026-02-19 05:00"), 2.0), ("B", "E", ts("2026-02-19 05:00"), 4.0), ("B", "D", ts("2025-11-01 06:00"), 1.0),
            ("new", "D", ts("2026-02-20 05:00"), 1.0)]
    found = usage.forecast_week(spark.createDataFrame(rows, HOURS), ts("2026-02-20 00:00")).collect()
    assert {r.building_id for r in found} == {"B"} and len(found) == 168
    assert sorted({r.forecast_kwh for r in found}) == [2.0, 3.0]
