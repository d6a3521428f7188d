"""Approximate aggregates against exact answers computed the slow way."""

from pyspark.sql import functions as F

from gridlake.plans import models


def test_distinct_devices_within_five_percent(spark, sf01):
    approx = models.approx_devices_per_building_day(spark, sf01)
    staged = models.full_staging(spark, sf01).where(
        F.col("energy_consumption_kwh").isNotNull() & F.col("device_id").isNotNull())
    exact = staged.groupBy("building_id", "event_date").agg(
        F.countDistinct("device_id").alias("exact"))
    joined = approx.join(exact, [approx.building_id.eqNullSafe(exact.building_id),
                                 approx.event_date.eqNullSafe(exact.event_date)], "full_outer")
    rows = joined.collect()
    assert rows and all(r["exact"] is not None and r["approx_devices"] is not None for r in rows)
    assert all(abs(r["approx_devices"] - r["exact"]) <= 0.05 * r["exact"] for r in rows)


def test_quantiles_are_readings_within_one_percent_rank(spark, sf01):
    approx = {(r["building_id"], r["device_id"]): r
              for r in models.approx_energy_quantiles_device(spark, sf01).collect()}
    staged = models.full_staging(spark, sf01).where(
        F.col("energy_consumption_kwh").isNotNull() & F.col("building_id").isNotNull()
        & F.col("device_id").isNotNull())
    values = {}
    for r in staged.select("building_id", "device_id", "energy_consumption_kwh").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert set(values) == set(approx)
    for key, xs in values.items():
        xs.sort()
        n = len(xs)
        assert approx[key]["readings"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            v = approx[key][col]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (key, col)
            assert any(abs(i / n - q) <= 0.01 + 1 / n for i in ranks), (key, col)
