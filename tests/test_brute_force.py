"""Jobs without reference SQL, checked against slow, obviously-right versions."""

import datetime as dt
import json

from pyspark.sql import functions as F

from gridlake.operators import rollups
from gridlake.operators.history import latest_device_status, snapshot_scd2
from gridlake.operators.staging import stage_events
from gridlake.plans import impact, ingest
from gridlake.plans.impact import kpi_changes
from gridlake.sources.tables import TableFolder

STRINGS = ("ingestion_batch_id", "event_id", "device_id", "building_id", "status", "source_file")
NUMBERS = ("energy_consumption", "temperature")
TIMES = ("timestamp", "ingested_at")


def _reject_constant(name):
    raise ValueError(name)


def python_parse(line):
    """A strict line parser in plain Python: (is_valid, fields) with UTC-aware times."""
    try:
        obj = json.loads(line, parse_constant=_reject_constant)
    except (ValueError, TypeError):
        return False, None
    if not isinstance(obj, dict):
        return False, None
    out = {}
    for key in STRINGS + NUMBERS + TIMES:
        value = obj.get(key)
        if value is None:
            out[key] = None
        elif key in STRINGS:
            if not isinstance(value, str):
                return False, None
            out[key] = value
        elif key in NUMBERS:
            if isinstance(value, bool) or not isinstance(value, (int, float)):
                return False, None
            out[key] = float(value)
        else:
            if not isinstance(value, str):
                return False, None
            try:
                moment = dt.datetime.fromisoformat(value)
            except ValueError:
                return False, None
            if moment.tzinfo is None:
                moment = moment.replace(tzinfo=dt.timezone.utc)
            out[key] = moment.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return True, out


def test_parse_matches_python(spark, tables):
    lines = TableFolder(spark, tables).landing_lines().collect()
    expected = {}
    for r in lines:
        ok, fields = python_parse(r["line"])
        expected[(r["source_file"], r["line_no"])] = (ok, fields)
    got = ingest.parse_landing_lines(spark, tables).collect()
    assert len(got) == len(lines)
    for r in got:
        ok, fields = expected[(r["source_file"], r["line_no"])]
        assert r["is_valid"] == ok, (r["source_file"], r["line_no"])
        if ok:
            for key, value in fields.items():
                if key != "source_file":
                    assert r[key] == value, (r["source_file"], r["line_no"], key)


def test_rejected_files_match_python(spark, tables):
    lines = TableFolder(spark, tables).landing_lines().collect()
    per_file = {}
    for r in lines:
        ok, _ = python_parse(r["line"])
        seen = per_file.setdefault(r["source_file"], {})
        seen[r["line_no"]] = seen.get(r["line_no"], True) and ok
    expected = {f: (len(v), sum(1 for ok in v.values() if not ok),
                    min((n for n, ok in v.items() if not ok), default=None))
                for f, v in per_file.items() if not all(v.values())}
    got = {r["source_file"]: (r["total_lines"], r["bad_lines"], r["first_bad_line"])
           for r in ingest.rejected_landing_files(spark, tables).collect()}
    assert got == expected


def _full_kpis(raw):
    staged = stage_events(raw)
    return rollups.building_energy_kpis(rollups.device_hourly_energy(staged),
                                        rollups.device_daily_quality(staged))


def test_kpi_changes_match_full_rebuilds(spark, sf01):
    raw = TableFolder(spark, sf01).meter_readings()
    new = raw.unionByName(impact.pending_rows(spark, sf01))
    full = kpi_changes(_full_kpis(raw), _full_kpis(new))
    sliced = impact.kpi_changes_after_load(spark, sf01)
    assert sorted(map(tuple, full.collect()), key=str) == sorted(map(tuple, sliced.collect()),
                                                                key=str)


def test_anomaly_flag_changes_match_full_rebuilds(spark, sf01):
    raw = TableFolder(spark, sf01).meter_readings()
    new = raw.unionByName(impact.pending_rows(spark, sf01))
    keys = ["building_id", "device_id", "event_hour"]

    def scored(df, tag):
        a = rollups.energy_anomalies(rollups.device_hourly_energy(stage_events(df)))
        return a.select(*keys, F.col("is_anomaly").alias(tag))

    both = scored(raw, "old").join(scored(new, "new"), keys)
    flips = {tuple(r[k] for k in keys) for r in both.where("old != new").collect()}
    got = {tuple(r[k] for k in keys) for r in impact.anomaly_flag_changes(spark, sf01).collect()}
    assert got == flips
