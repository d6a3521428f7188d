"""Reference SQL (DuckDB dialect) for the landing-line jobs.

A line is valid when it is a JSON object whose present, non-null known
fields have their types; times without an offset are read as UTC.
"""


def _string_ok(field: str) -> str:
    return f"coalesce(json_type(line, '$.{field}') IN ('VARCHAR', 'NULL'), true)"


def _number_ok(field: str) -> str:
    return (f"coalesce(json_type(line, '$.{field}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'),"
            " true)")


def _time_text(field: str) -> str:
    return f"json_extract_string(line, '$.{field}')"


def _time_value(field: str) -> str:
    text = _time_text(field)
    return (f"CASE WHEN regexp_matches({text}, '(Z|[+-][0-9][0-9]:?[0-9][0-9])$') "
            f"THEN TRY_CAST({text} AS TIMESTAMPTZ) "
            f"ELSE TRY_CAST({text} AS TIMESTAMP) AT TIME ZONE 'UTC' END")


def _time_ok(field: str) -> str:
    return (f"(json_type(line, '$.{field}') IS NULL OR json_type(line, '$.{field}') = 'NULL' "
            f"OR (json_type(line, '$.{field}') = 'VARCHAR' AND {_time_value(field)} IS NOT NULL))")


STRING_FIELDS = ("ingestion_batch_id", "event_id", "device_id", "building_id", "status",
                 "source_file")
NUMBER_FIELDS = ("energy_consumption", "temperature")
TIME_FIELDS = ("timestamp", "ingested_at")

# Field checks run only on well-formed JSON (CASE evaluates its branch lazily).
VALID_SQL = ("CASE WHEN coalesce(json_valid(line), false) THEN "
             + " AND ".join(["json_type(line) = 'OBJECT'"]
                            + [_string_ok(f) for f in STRING_FIELDS]
                            + [_number_ok(f) for f in NUMBER_FIELDS]
                            + [_time_ok(f) for f in TIME_FIELDS])
             + " ELSE false END")

PARSED_SQL = f"""
WITH checked AS (SELECT *, {VALID_SQL} AS is_valid FROM landing_lines)
SELECT source_file AS file_name, line_no, is_valid,
       CASE WHEN is_valid THEN json_extract_string(line, '$.ingestion_batch_id') END
           AS ingestion_batch_id,
       CASE WHEN is_valid THEN json_extract_string(line, '$.event_id') END AS event_id,
       CASE WHEN is_valid THEN json_extract_string(line, '$.device_id') END AS device_id,
       CASE WHEN is_valid THEN json_extract_string(line, '$.building_id') END AS building_id,
       CASE WHEN is_valid THEN {_time_value('timestamp')} END AS "timestamp",
       CASE WHEN is_valid THEN CAST(json_extract(line, '$.energy_consumption') AS DOUBLE) END
           AS energy_consumption,
       CASE WHEN is_valid THEN CAST(json_extract(line, '$.temperature') AS DOUBLE) END
           AS temperature,
       CASE WHEN is_valid THEN json_extract_string(line, '$.status') END AS status,
       CASE WHEN is_valid THEN {_time_value('ingested_at')} END AS ingested_at,
       CASE WHEN is_valid THEN json_extract_string(line, '$.source_file') END AS source_file
FROM checked
"""

PARSE_LINES_SQL = f"""
SELECT file_name AS source_file, line_no, is_valid, ingestion_batch_id, event_id, device_id,
       building_id, "timestamp", energy_consumption, temperature, status, ingested_at
FROM ({PARSED_SQL})
"""

REJECTED_FILES_SQL = f"""
WITH per_line AS (
  SELECT file_name, line_no, bool_and(is_valid) AS ok FROM ({PARSED_SQL})
  GROUP BY file_name, line_no)
SELECT file_name AS source_file, CAST(count(*) AS BIGINT) AS total_lines,
       CAST(count(*) FILTER (WHERE NOT ok) AS BIGINT) AS bad_lines,
       min(line_no) FILTER (WHERE NOT ok) AS first_bad_line
FROM per_line GROUP BY file_name HAVING count(*) FILTER (WHERE NOT ok) > 0
"""

LOADED_ROWS_SQL = f"""
WITH p AS ({PARSED_SQL}),
bad AS (SELECT DISTINCT file_name FROM p WHERE NOT is_valid)
SELECT ingestion_batch_id, event_id, device_id, building_id, "timestamp", energy_consumption,
       temperature, status, ingested_at, source_file
FROM p WHERE file_name NOT IN (SELECT file_name FROM bad)
"""

LANDED_FILES_SQL = f"""
WITH p AS ({PARSED_SQL}),
bad AS (SELECT DISTINCT file_name FROM p WHERE NOT is_valid),
files AS (
  SELECT file_name, CAST(count(DISTINCT line_no) AS BIGINT) AS rows FROM p
  WHERE file_name NOT IN (SELECT file_name FROM bad) GROUP BY file_name)
SELECT file_name AS source_file,
       regexp_extract(file_name, '^iot_energy_([0-9]{{14}})', 1) AS ingestion_batch_id,
       substr(regexp_extract(file_name, '^iot_energy_([0-9]{{14}})', 1), 1, 4) AS year,
       substr(regexp_extract(file_name, '^iot_energy_([0-9]{{14}})', 1), 5, 2) AS month,
       rows
FROM files
"""
