"""Line parsing, whole-file rejection, landing layout and the JSON-lines round trip."""

from pyspark.sql import functions as F

from gridlake.plans import ingest
from gridlake.schemas import LANDING_SCHEMA, RAW_COLUMNS
from gridlake.session import Workspace
from gridlake.sources import landing
from gridlake.sources.jsonl import parse_json_lines
from gridlake.sources.tables import TableFolder

# Made-up delivery lines for the tests: one good file, one file with a broken line.
GOOD = ('{"ingestion_batch_id": "20260301000000", "event_id": "D-1_202603010015", '
        '"device_id": "D-1", "building_id": "B", "timestamp": "2026-03-01T00:15:00", '
        '"energy_consumption": 2, "temperature": 21.5, "status": " online\\t", '
        '"ingested_at": "2026-03-01T01:00:00.123456+02:00", '
        '"source_file": "iot_energy_20260301000000-gw001.jsonl", "firmware": "x", "rssi_dbm": -70}')
MISSING_TEMP = ('{"ingestion_batch_id": "20260301000000", "event_id": "D-1_202603010030", '
                '"device_id": "D-1", "temp_c": 20.0, "timestamp": "2026-03-01T00:30:00", '
                '"energy_consumption": null, "status": "ONLİNE", '
                '"ingested_at": "2026-03-01T01:00:00+00:00", '
                '"source_file": "iot_energy_20260301000000-gw001.jsonl"}')
BAD_LINES = ['{"device_id": "D-2", "energy_consumption": "lots"}',
             '{"device_id": "D-2", "timestamp": "2026-13-2026-02-28T00:15:00"}',
             '{"device_id": "D-2", "energy',
             '\x00\x01 gateway keepalive',
             '']


def _lines(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_parse_marks_valid_and_invalid_lines(spark):
    rows = [("a.jsonl", 1, GOOD), ("a.jsonl", 2, MISSING_TEMP)] + [
        ("b.jsonl", i + 1, line) for i, line in enumerate(BAD_LINES)]
    parsed = parse_json_lines(_lines(spark, rows)).orderBy("source_file", "line_no").collect()
    assert [r["is_valid"] for r in parsed] == [True, True] + [False] * len(BAD_LINES)
    good = parsed[0]["record"]
    assert good["energy_consumption"] == 2.0 and good["status"] == " online\t"
    assert str(good["ingested_at"]) == "2026-02-28 23:00:00.123456"
    assert parsed[1]["record"]["temperature"] is None
    assert parsed[1]["record"]["status"] == "ONLİNE"
    assert all(all(v is None for v in r["record"]) for r in parsed[2:])


def test_bad_file_rejected_whole_and_repeated_delivery_loaded_twice(spark):
    rows = [("iot_energy_20260301000000-gw001.jsonl", 1, GOOD),
            ("iot_energy_20260301000000-gw001.jsonl", 1, GOOD),
            ("iot_energy_20260301000000-gw002.jsonl", 1, GOOD.replace("gw001", "gw002")),
            ("iot_energy_20260301000000-gw002.jsonl", 2, BAD_LINES[0])]
    ws = Workspace(spark, "test_ingest")
    result = landing.ingest(spark, _lines(spark, rows), ws.path("raw"), ws.path("landing"))
    assert result["count"] == 2
    report = result["rejected"].collect()
    assert [(r["source_file"], r["total_lines"], r["bad_lines"], r["first_bad_line"])
            for r in report] == [("iot_energy_20260301000000-gw002.jsonl", 2, 1, 2)]
    landed = landing.read_landed(spark, ws.path("landing")).collect()
    assert len(landed) == 1
    assert (landed[0]["year"], landed[0]["month"], landed[0]["ingestion_batch_id"]) == (
        "2026", "03", "20260301000000")
    again = landing.ingest(spark, _lines(spark, rows[:1]), ws.path("raw2"), ws.path("landing"))
    assert again["count"] == 1
    assert landing.read_landed(spark, ws.path("landing")).count() == 1


def test_ingest_matches_parse_of_valid_files(spark, sf01):
    loaded = ingest.ingest_landing_files(spark, sf01)
    parsed = ingest.parse_landing_lines(spark, sf01)
    bad = parsed.where(~F.col("is_valid")).select("source_file").distinct()
    expected = parsed.join(bad, ["source_file"], "left_anti").count()
    assert loaded.count() == expected
    assert ingest.rejected_landing_files(spark, sf01).count() == bad.count()


def test_export_round_trip_keeps_every_row(spark, sf001):
    raw = TableFolder(spark, sf001).meter_readings().select(*RAW_COLUMNS)
    back = ingest.export_readings_jsonl(spark, sf001)
    assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0
