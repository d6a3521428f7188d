"""Episodes, medians, rolling windows, level shifts, deliveries and backfills with hand-computed values."""

import datetime as dt

from pyspark.sql import functions as F

from gridlake.operators import trends
from gridlake.schemas import DAILY_QUALITY_SCHEMA, RAW_COLUMNS
from tests.rows import raw_frame, raw_row, ts

HOURS = "building_id string, device_id string, event_hour timestamp, avg_energy_kwh double"


def test_episodes_cross_midnight_and_end_at_gaps(spark):
    flagged = [("B", "D1", "2026-03-01 23:00", 2.5), ("B", "D1", "2026-03-02 00:00", -3.0), ("B", "D1", "2026-03-02 01:00", 3.0),
               ("B", "D1", "2026-03-02 03:00", -2.0), ("B", "D2", "2026-03-02 00:00", 2.0), ("C", "D1", "2026-03-02 00:00", 2.0)]
    rows = [(b, d, ts(h), z, True) for b, d, h, z in flagged] + [("B", "D1", ts("2026-03-02 02:00"), 1.0, False), ("B", "D1", None, 9.0, True)]
    found = trends.anomaly_episodes(spark.createDataFrame(
        rows, "building_id string, device_id string, event_hour timestamp, z_score double, is_anomaly boolean"))
    assert sorted((r.building_id, r.device_id, r.episode_start.hour, r.episode_end.hour, r.hours, r.peak_z_score, r.devices_affected)
                  for r in found.collect()) == [
        ("B", "D1", 3, 3, 1, -2.0, 1), ("B", "D1", 23, 1, 3, 3.0, 2), ("B", "D2", 0, 0, 1, 2.0, 2), ("C", "D1", 0, 0, 1, 2.0, 1)]


def test_medians_of_even_groups_and_without_spread(spark):
    at = lambda day, hour: ts(f"2026-03-{day:02d} {hour:02d}:00")
    rows = [("B", "D", at(day, 5), value) for day, value in enumerate([1.0, 2.0, 4.0, 50.0], 1)]
    rows += [("B", "D", at(day, 6), 7.0) for day in (1, 2, 3)] + [("B", "D", at(4, 6), 8.0), (None, "D", at(1, 5), 1.0)]
    found = {(r.event_hour.day, r.event_hour.hour): r for r in trends.hour_of_day_scores(spark.createDataFrame(rows, HOURS)).collect()}
    assert len(found) == 8
    last = found[4, 5]  # median 3, distances 2, 1, 1, 47
    assert (last.median_energy_kwh, last.mad_energy_kwh, last.is_anomaly) == (3.0, 1.5, True)
    assert abs(last.robust_score - 47 / (1.4826 * 1.5)) < 1e-12
    assert found[4, 6].mad_energy_kwh == 0 and found[4, 6].robust_score is None and found[4, 6].is_anomaly is False


def test_quality_window_counts_calendar_days(spark):
    day = lambda n: dt.date(2026, 3, n)
    rows = [("B", "D1", day(1), 10, 0, 5, 0, 0.5), ("B", "D2", day(1), 30, 0, 1, 2, 0.03), ("B", "D1", day(7), 1, 0, 0, 1, 0.0),
            ("B", None, day(8), 7, 0, 1, 0, 0.1), ("b", "D1", day(8), 3, 0, 3, 3, 1.0), (None, "D1", day(8), 3, 0, 3, 3, 1.0)]
    found = trends.building_quality_trend(spark.createDataFrame(rows, DAILY_QUALITY_SCHEMA))
    assert sorted((r[0], r[1].day, *r[2:]) for r in found.collect()) == [
        ("B", 1, 1, 40, 0.15, 0.05), ("B", 7, 2, 41, 0.1463, 0.0732), ("B", 8, 2, 8, 0.125, 0.125), ("b", 8, 1, 3, 1.0, 1.0)]


def test_drift_prefers_the_archive_and_needs_the_week_before(spark):
    at = lambda day, hour=0: ts(f"2026-03-{day:02d} {hour:02d}:00")
    archive = [("B", "D", at(2), 1.0), ("B", "D", at(8, 23), 3.0)]  # Monday to Sunday
    hourly = [("B", "D", at(8, 23), 99.0), ("B", "D", at(9), 6.0), ("B", "D", at(23), 6.0), ("B", None, at(9), 6.0)]
    hours = trends.with_archive(spark.createDataFrame(hourly, HOURS), spark.createDataFrame(archive, HOURS))
    found = [tuple(r)[2:] for r in trends.device_energy_drift(hours).sort("week_start").collect()]
    assert found[0] == (dt.date(2026, 3, 2), 2, 2.0, None, None, None, False)
    assert found[1][:5] == (dt.date(2026, 3, 9), 1, 6.0, 2.0, 4.0)
    assert abs(found[1][5] - 4 / 2 ** 0.5) < 1e-12 and found[1][6] is True
    assert found[2] == (dt.date(2026, 3, 23), 1, 6.0, None, None, None, False)


def test_delivered_rows_pair_off_one_to_one(spark):
    row = lambda event, energy=1.0: raw_row(event, None, "D", None, energy, None, "online", "2026-03-02 00:00")
    raw = raw_frame(spark, [row("a"), row("a"), row("b"), row("b", None), row("other")])
    sent = {"thrice": [row("a")] * 3, "known": [row("b"), row("b", None)], "new": [row("a", 2.0), row("A")]}
    delivered = None
    for name, rows in sent.items():
        some = raw_frame(spark, rows).withColumn("file", F.lit(name))
        delivered = some if delivered is None else delivered.unionByName(some)
    found = trends.repeated_deliveries(delivered, raw, RAW_COLUMNS).collect()
    assert sorted(map(tuple, found)) == [("known", 2, 2, "repeated"), ("new", 2, 0, "new"), ("thrice", 3, 2, "partial")]
