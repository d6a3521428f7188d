"""Models refreshed after a load equal models built in full."""

from pyspark.sql import functions as F

from gridlake.operators import rollups
from gridlake.operators.staging import stage_events
from gridlake.plans.impact import pending_rows
from gridlake.plans.refresh import refresh_models_after_load
from gridlake.plans.refresh_sql import REFRESH_SQL
from gridlake.sources.tables import TableFolder
from tests.compare import assert_same, duck, rows_equal
from tests.rows import raw_frame, raw_row


def test_refresh_matches_reference_sql(spark, tables):
    assert_same(refresh_models_after_load(spark, tables), duck(tables), REFRESH_SQL, key=[0, 1])


def test_merged_baseline_forgets_a_corrected_glitch(spark):
    """Equal readings but for one glitch of 99999.999, which a later copy corrects: the deviation is zero again."""
    row = lambda hour, energy, arrived: raw_row(f"e{hour}", "B", "D", f"2026-03-0{1 + hour // 4} 0{hour % 4}:00", energy, 20.0, "online", arrived)
    raw = raw_frame(spark, [row(h, 99999.999 if h == 3 else 0.1, "2026-03-04 00:00") for h in range(8)])
    for rows, spread in ((raw, True), (raw.unionByName(raw_frame(spark, [row(3, 0.1, "2026-03-05 00:00")])), False)):
        hourly = rollups.device_hourly_energy(stage_events(rows))
        merged = rollups.merged_baseline(rollups.daily_moments(hourly)).first()
        plain = rollups.device_baseline(hourly).first()
        assert rows_equal(tuple(merged), tuple(plain), 1e-12, 1e-12)
        assert (merged.stddev_energy_kwh > 1e-9) == spread
    one = rollups.merged_baseline(rollups.daily_moments(hourly.limit(1))).first()
    assert one.hours == 1 and one.stddev_energy_kwh is None


def test_dates_reach_the_scan_as_time_ranges(spark, sf001):
    import datetime as dt

    from gridlake.operators.incremental import on_dates

    raw = TableFolder(spark, sf001).meter_readings()
    days = [dt.date(2026, 2, 10), dt.date(2026, 2, 11), dt.date(2026, 2, 14), None]
    part = on_dates(raw, days)
    day = F.date_format("timestamp", "yyyy-MM-dd")
    assert part.count() == raw.where(day.isin("2026-02-10", "2026-02-11", "2026-02-14") | F.col("timestamp").isNull()).count() > 0
    spark.conf.set("spark.sql.maxMetadataStringLength", "5000")
    try:
        plan = part._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(timestamp,2026-02-14" in plan
