"""Hand-computed cases for cleaning, rollups, anomalies and the data checks."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from gridlake.functions.keys import event_key
from gridlake.functions.metrics import ratio_half_up
from gridlake.operators import checks, rollups
from gridlake.operators.history import latest_device_status
from gridlake.operators.staging import stage_events
from tests.rows import raw_frame, raw_row, ts

D = "2026-04-26 "


@pytest.fixture(scope="module")
def cleaning_case(spark):
    rows = [
        raw_row("e1", "B1", "D1", D + "10:00", 1.0, 20.0, "online", D + "12:00"),
        raw_row("e1", "B1", "D1", D + "10:00", 2.0, 20.0, "ONLINE", D + "13:00"),
        raw_row("e2", "B1", "D1", D + "10:15", 4.0, None, "1", D + "12:00"),
        raw_row("e3", "B1", "D1", D + "11:00", 9.0, 26.0, "true", D + "12:00"),
        raw_row("e4", "B1", "D1", D + "11:15", -1.5, 99.0, "offline", D + "12:00"),
        raw_row("e5", "B1", "D1", D + "11:30", None, 99.0, "0", D + "12:00"),
        raw_row("e6", "B1", "D2", D + "10:00", 0.0, None, " online", D + "12:00"),
        raw_row("e6", "B1", "D2", D + "04:00", 0.0, 23.0, None, D + "12:00"),
        raw_row("e7", "B2", "D3", D + "10:00", None, 21.0, "FALSE", D + "12:00"),
        raw_row("e8", "B1", "D4", D + "10:00", 5.0, 22.0, "online", D + "12:00"),
    ]
    staged = stage_events(raw_frame(spark, rows)).cache()
    yield staged
    staged.unpersist()


def test_staging_keeps_latest_copy_and_shifted_copy(cleaning_case):
    staged = cleaning_case
    assert staged.count() == 9
    e1 = staged.where("event_id = 'e1'").first()
    assert e1["energy_consumption_kwh"] == 2.0 and e1["status_normalized"] == "online"
    assert staged.where("event_id = 'e6'").count() == 2
    e4 = staged.where("event_id = 'e4'").first()
    assert e4["energy_consumption_kwh"] is None and e4["had_negative_energy"]
    assert not e4["had_null_metric"]
    e6 = {r["event_timestamp"].hour: r for r in staged.where("event_id = 'e6'").collect()}
    assert e6[10]["status_normalized"] == "unknown" and e6[4]["status_normalized"] == "unknown"


def test_hourly_rollup(cleaning_case):
    hourly = {(r["device_id"], r["event_hour"].hour): r
              for r in rollups.device_hourly_energy(cleaning_case).collect()}
    assert set(hourly) == {("D1", 10), ("D1", 11), ("D2", 4), ("D2", 10), ("D4", 10)}
    d1 = hourly[("D1", 10)]
    assert (d1["avg_energy_kwh"], d1["peak_energy_kwh"], d1["avg_temperature_celsius"],
            d1["events_in_hour"]) == (3.0, 4.0, 20.0, 2)
    assert hourly[("D1", 11)]["avg_temperature_celsius"] == 26.0
    assert hourly[("D2", 10)]["avg_temperature_celsius"] is None


def test_daily_quality_and_latest_status(cleaning_case):
    q = {r["device_id"]: r for r in rollups.device_daily_quality(cleaning_case).collect()}
    got = {d: (r["events_received"], r["invalid_negative_energy_events"],
               r["null_metric_events"], r["offline_events"], r["null_ratio"])
           for d, r in q.items()}
    assert got == {"D1": (5, 1, 2, 2, 0.4), "D2": (2, 0, 1, 0, 0.5),
                   "D3": (1, 0, 1, 1, 1.0), "D4": (1, 0, 0, 0, 0.0)}
    latest = {r["device_id"]: (r["status_normalized"], r["observed_at"].hour)
              for r in latest_device_status(cleaning_case).collect()}
    assert latest == {"D1": ("offline", 11), "D2": ("unknown", 10), "D3": ("offline", 10),
                      "D4": ("online", 10)}


def test_building_kpis_are_unweighted_and_drop_days_without_energy(cleaning_case):
    hourly = rollups.device_hourly_energy(cleaning_case)
    quality = rollups.device_daily_quality(cleaning_case)
    kpis = rollups.building_energy_kpis(hourly, quality).collect()
    assert len(kpis) == 1
    b1 = kpis[0]
    assert b1["building_id"] == "B1"
    assert math.isclose(b1["building_avg_energy_kwh"], 3.4)
    assert b1["building_peak_energy_kwh"] == 9.0
    assert math.isclose(b1["building_avg_temperature_celsius"], 22.75)
    assert (b1["total_events"], b1["invalid_negative_energy_events"], b1["null_metric_events"],
            b1["offline_events"]) == (6, 1, 3, 2)
    assert math.isclose(b1["avg_null_ratio"], 0.3)


def test_anomaly_scores_of_the_cleaning_case(cleaning_case):
    scored = {(r["device_id"], r["event_hour"].hour): r for r in
              rollups.energy_anomalies(rollups.device_hourly_energy(cleaning_case)).collect()}
    assert math.isclose(scored[("D1", 10)]["z_score"], -0.7071067811865476)
    assert math.isclose(scored[("D1", 11)]["stddev_energy_kwh"], 4.242640687119285)
    assert scored[("D2", 4)]["z_score"] is None and scored[("D2", 4)]["stddev_energy_kwh"] == 0.0
    assert scored[("D4", 10)]["stddev_energy_kwh"] is None
    assert not any(r["is_anomaly"] for r in scored.values())


def _hourly(spark, means):
    base = dt.datetime(2026, 4, 26, tzinfo=dt.timezone.utc)
    rows = [("B", "D", base + dt.timedelta(hours=i), (base + dt.timedelta(hours=i)).date(),
             float(m), float(m), None, 1) for i, m in enumerate(means)]
    return spark.createDataFrame(
        rows, "building_id string, device_id string, event_hour timestamp, event_date date, "
              "avg_energy_kwh double, peak_energy_kwh double, "
              "avg_temperature_celsius double, events_in_hour long").coalesce(1)


@pytest.mark.parametrize("means,flagged", [
    ([1, 1, 1, 1, 1, 7], [7.0]),
    ([1, 1, 1, 1, 100], []),
    ([1, 5, 3, 3, 3, 3, 3, 3, 3], [1.0, 5.0]),
])
def test_anomaly_threshold_boundaries(spark, means, flagged):
    out = rollups.energy_anomalies(_hourly(spark, means)).where("is_anomaly").collect()
    assert sorted(r["avg_energy_kwh"] for r in out) == flagged


def test_surrogate_key_vector_and_null_positions(spark):
    df = spark.createDataFrame(
        [("evt-1", "BLD-001-DEV-001", ts("2026-04-26 10:00")), ("a", None, None),
         (None, "a", None)], "event_id string, device_id string, timestamp timestamp")
    keys = [r[0] for r in df.select(event_key()).collect()]
    assert keys[0] == "536dbb83e875b9081b544b1f8d793f3a"
    assert keys[1] != keys[2]


def test_dedup_ties_prefer_larger_energy(spark):
    rows = [raw_row("e", "B", "D", D + "10:00", e, 20.0, "online", D + "12:00")
            for e in (None, -1.0, 2.0)]
    staged = stage_events(raw_frame(spark, rows)).collect()
    assert len(staged) == 1 and staged[0]["energy_consumption_kwh"] == 2.0


def test_ratio_rounds_half_away_from_zero(spark):
    row = spark.range(1).select(ratio_half_up(F.lit(57), F.lit(800)).alias("a"),
                                ratio_half_up(F.lit(1), F.lit(3)).alias("b"),
                                ratio_half_up(F.lit(0), F.lit(0)).alias("c")).first()
    assert row["a"] == 0.0713 and row["b"] == 0.3333 and row["c"] is None


def test_row_checks(spark):
    df = spark.createDataFrame([("a", "online", -0.1), ("a", None, 0.0), ("b", "broken", None),
                                (None, "online", None), (None, "online", 1.0)],
                               "k string, s string, e double")
    assert checks.check_not_null(df, "s").count() == 1
    assert [r["s"] for r in checks.check_accepted_values(df, "s").collect()] == ["broken"]
    dupes = checks.check_unique(df, "k").collect()
    assert [(r["k"], r["occurrences"]) for r in dupes] == [("a", 2)]
    assert [r["e"] for r in checks.check_non_negative(df, "e").collect()] == [-0.1]


def test_null_ratio_boundary(spark):
    q = spark.createDataFrame([(3, 20), (4, 20)], "k long, n long").select(
        ratio_half_up("k", "n").alias("null_ratio"))
    assert [r[0] for r in checks.check_null_ratio(q).collect()] == [0.2]


def test_recent_data_boundaries(spark):
    as_of = ts("2026-04-26 16:00")
    def check(times):
        df = spark.createDataFrame([(t,) for t in times], "event_timestamp timestamp")
        return checks.check_recent_data(df, as_of).count()
    assert check([ts("2026-04-26 10:00")]) == 0
    assert check([ts("2026-04-26 09:59:59")]) == 1
    assert check([]) == 0


def test_source_freshness_grades(spark):
    runs = spark.createDataFrame([(1, ts("2026-04-26 20:00"))], "run_id long, as_of timestamp")
    def grade(hours_old):
        arrivals = [(ts("2026-04-26 20:00") - dt.timedelta(hours=h),) for h in hours_old]
        raw = spark.createDataFrame(arrivals, "ingested_at timestamp")
        return checks.source_freshness(raw, runs).first()["freshness"]
    assert grade([5]) == "pass" and grade([7]) == "warn" and grade([13]) == "error"
    assert grade([]) == "error"
    assert grade([30, 5]) == "pass"
