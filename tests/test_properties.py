"""Properties: results ignore row order and partitioning; history stays well formed;
rollup totals add up; scalar helpers agree with plain-Python versions."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gridlake.functions.metrics import ratio_half_up
from gridlake.functions.status import normalize_status
from gridlake.operators import rollups
from gridlake.operators.staging import stage_events
from gridlake.plans import history, models
from gridlake.sources.tables import TableFolder


def _sorted_rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_staging_ignores_row_order_and_partitioning(spark, sf001):
    raw = TableFolder(spark, sf001).meter_readings()
    shuffled = raw.orderBy(F.rand(7)).repartition(5)
    assert _sorted_rows(stage_events(raw)) == _sorted_rows(stage_events(shuffled))


def test_total_events_add_up_to_valid_staged_rows(spark, sf001):
    staged = models.full_staging(spark, sf001)
    hourly = rollups.device_hourly_energy(staged)
    kpis = rollups.building_energy_kpis(hourly, rollups.device_daily_quality(staged))
    valid = staged.where(F.col("energy_consumption_kwh").isNotNull()).count()
    assert hourly.agg(F.sum("events_in_hour")).first()[0] == valid
    in_kpis = staged.where(F.col("energy_consumption_kwh").isNotNull()
                           & F.col("building_id").isNotNull()).count()
    nulls = staged.where(F.col("energy_consumption_kwh").isNotNull()
                         & F.col("building_id").isNull()).count()
    assert kpis.agg(F.sum("total_events")).first()[0] == in_kpis + nulls


def test_snapshot_history_is_well_formed(spark, sf01):
    hist = history.device_status_snapshot(spark, sf01)
    assert hist.where(F.col("valid_to").isNull()).groupBy("device_id").count() \
        .where("count > 1").count() == 0
    a, b = hist.alias("a"), hist.alias("b")
    overlaps = a.join(b, (F.col("a.device_id") == F.col("b.device_id"))
                      & (F.col("a.valid_from") < F.col("b.valid_from"))
                      & (F.col("a.valid_to").isNull()
                         | (F.col("a.valid_to") > F.col("b.valid_from"))))
    assert overlaps.count() == 0


def python_status(value):
    if value is None:
        return "unknown"
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in value)
    if folded in ("online", "1", "true"):
        return "online"
    if folded in ("offline", "0", "false"):
        return "offline"
    return "unknown"


SPELLINGS = st.one_of(
    st.none(),
    st.sampled_from(["online", "ONLINE", "Online", "1", "0", "true", "TRUE", "false", "offline",
                     "OFFLINE", " online", "online ", "\tonline", "ONLİNE", "ｏｎｌｉｎｅ", "",
                     "degraded", "n/a", "standby", "OffLine", "FaLsE"]),
    st.text(alphabet="onlifeONLIFEtruTRU10 İı\t", max_size=8))


@settings(max_examples=25, deadline=None)
@given(st.lists(SPELLINGS, min_size=1, max_size=30))
def test_status_normalization_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "status string")
    got = [r[0] for r in df.select(normalize_status("status")).collect()]
    assert got == [python_status(v) for v in values]


def python_ratio(k, n):
    if n == 0:
        return None
    scaled = Fraction(k * 10000, n)
    whole = int(scaled)
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return whole / 10000


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5000), st.integers(0, 5000)), min_size=1, max_size=40))
def test_ratio_rounding_matches_exact_fractions(spark, pairs):
    pairs = [(min(k, n), n) for k, n in pairs]
    df = spark.createDataFrame(pairs, "k long, n long")
    got = [r[0] for r in df.select(ratio_half_up("k", "n")).collect()]
    assert got == [python_ratio(k, n) for k, n in pairs]
