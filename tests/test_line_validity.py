"""Which delivered lines count as valid; the lines are made up for the test."""

from gridlake.sources.jsonl import parse_json_lines

GOOD = [
    '{"device_id": "D1", "timestamp": "2026-02-28T10:15:00", "energy_consumption": 1}',
    '{"device_id": "D1", "status": null, "firmware": {"a": 1}}\r', '\t{"device_id": "D1", "temperature": -2.5e0}\t', "{}",
    '{"timestamp": "2026-02-28T10:15:00.123456+00:00"}',
]
BAD = [
    '{"status": 1}', '{"status": true}', '{"device_id": {"a": 1}}', '{"timestamp": 5}', '{"timestamp": "2026"}',
    '{"timestamp": "2026-02-28"}', '{"timestamp": "2026-02-31T00:00:00"}', '{"device_id": "a"} {"device_id": "b"}',
    '{"device_id": "a"}, {"device_id": "b"}', '{"device_id": "a"} tail', '{"energy_consumption": "1.5"}', "[]", "5", "", None,
    '{"device_id": "a"', '{"energy_consumption": NaN}',
]


def test_line_validity(spark):
    lines = spark.createDataFrame([(i, line) for i, line in enumerate(GOOD + BAD)], "line_no int, line string")
    rows = parse_json_lines(lines).orderBy("line_no").collect()
    assert [r.is_valid for r in rows] == [True] * len(GOOD) + [False] * len(BAD)
    assert rows[1].record.device_id == "D1" and rows[2].record.temperature == -2.5
    assert all(v is None for r in rows[len(GOOD):] for v in r.record)
