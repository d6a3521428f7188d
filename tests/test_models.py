"""Model jobs against their reference SQL on the sf0.01 tables."""

import pytest

from gridlake.plans import models, models_sql
from tests.compare import assert_same, duck

CASES = [
    ("stage_readings_full", models_sql.STAGING_FULL_SQL, [0]),
    ("event_surrogate_keys", models_sql.EVENT_SURROGATE_KEYS_SQL, [3]),
    ("normalize_status_values", models_sql.STATUS_SPELLINGS_SQL, [0]),
    ("device_hourly_energy", models_sql.HOURLY_SQL, [0, 1, 2]),
    ("device_daily_quality", models_sql.DAILY_QUALITY_SQL, [0, 1, 2]),
    ("building_energy_kpis", models_sql.KPIS_SQL, [0, 1]),
    ("device_energy_baseline", models_sql.BASELINE_SQL, [0, 1]),
    ("energy_anomalies", models_sql.ANOMALIES_SQL, [0, 1, 3]),
    ("building_anomaly_summary", models_sql.ANOMALY_SUMMARY_SQL, [0, 1]),
    ("top_anomalous_devices", models_sql.TOP_ANOMALOUS_SQL, [0]),
    ("device_quality_scorecard", models_sql.SCORECARD_SQL, [0, 1]),
    ("latest_device_status", models_sql.LATEST_STATUS_SQL, [0]),
    ("check_null_ratio", models_sql.NULL_RATIO_CHECK_SQL, [0, 1, 2]),
    ("check_not_null_staging", models_sql.NOT_NULL_STAGING_SQL, [0, 1]),
    ("building_load_profile", models_sql.LOAD_PROFILE_SQL, [0, 1]),
]


@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_model_matches_reference_sql(spark, tables, name, sql, key):
    df = getattr(models, name)(spark, tables)
    assert_same(df, duck(tables), sql, key=key)
