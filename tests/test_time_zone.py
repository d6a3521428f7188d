"""Results do not depend on the session time zone: dates and hours are UTC by construction."""

import pytest

from gridlake.plans import checks, ingest, models, profiles


@pytest.mark.parametrize("job", [models.device_hourly_energy, checks.check_source_freshness,
                                 ingest.parse_landing_lines, profiles.future_dated_readings])
def test_same_result_in_any_session_time_zone(spark, sf001, job):
    def run():
        return sorted(tuple(str(v) for v in r) for r in job(spark, sf001).collect())

    base = run()
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        shifted = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert shifted == base
