"""Physical plans: no Python in the hot path, pushed-down filters, top-1 deduplication."""

import datetime as dt

from gridlake.operators import rollups
from gridlake.operators.history import latest_device_status, status_transitions
from gridlake.operators.incremental import reprocess_window
from gridlake.operators.staging import stage_events
from gridlake.sources.tables import TableFolder


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _all_plans(spark, folder):
    raw = TableFolder(spark, folder).meter_readings()
    staged = stage_events(raw)
    hourly = rollups.device_hourly_energy(staged)
    quality = rollups.device_daily_quality(staged)
    return {
        "staging": staged,
        "hourly": hourly,
        "kpis": rollups.building_energy_kpis(hourly, quality),
        "anomalies": rollups.energy_anomalies(hourly),
        "latest": latest_device_status(staged),
        "transitions": status_transitions(staged),
    }


def test_no_python_evaluation(spark, sf001):
    for name, df in _all_plans(spark, sf001).items():
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_dedup_is_a_top1_window_limited_before_the_shuffle(spark, sf001):
    plan = _plan(_all_plans(spark, sf001)["staging"])
    assert plan.count("WindowGroupLimit") >= 1


def test_lookback_filter_reaches_the_scan(spark, sf001):
    raw = TableFolder(spark, sf001).meter_readings()
    cutoff = dt.datetime(2026, 2, 20, tzinfo=dt.timezone.utc)
    window = reprocess_window(raw, cutoff).select("event_id", "timestamp")
    text = spark._jvm.PythonSQLUtils.explainString(window._jdf.queryExecution(), "formatted")
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in text
    assert "ReadSchema: struct<event_id:string,timestamp:timestamp>" in text
