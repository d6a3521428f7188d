"""Reference SQL (DuckDB dialect) for the raw-feed profile jobs."""

from gridlake.plans.models_sql import HOURLY_SQL

ARRIVAL_LAG_SQL = """
WITH r AS (
  SELECT *, (epoch_us(ingested_at) - epoch_us("timestamp")) / 3600000000.0 AS lag
  FROM meter_readings)
SELECT ingestion_batch_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count("timestamp") AS BIGINT) AS timed_rows,
       CAST(count(*) FILTER (WHERE lag > 48) AS BIGINT) AS late_rows,
       max(lag) AS max_lag_hours,
       CAST(count(*) FILTER (WHERE "timestamp" > ingested_at) AS BIGINT) AS ahead_rows
FROM r GROUP BY ingestion_batch_id
"""

FUTURE_DATED_SQL = """
WITH r AS (
  SELECT *, make_timestamptz(CAST(substr(ingestion_batch_id, 1, 4) AS INTEGER),
                             CAST(substr(ingestion_batch_id, 5, 2) AS INTEGER),
                             CAST(substr(ingestion_batch_id, 7, 2) AS INTEGER),
                             CAST(substr(ingestion_batch_id, 9, 2) AS INTEGER),
                             CAST(substr(ingestion_batch_id, 11, 2) AS INTEGER),
                             CAST(substr(ingestion_batch_id, 13, 2) AS DOUBLE), 'UTC') AS batch_end
  FROM meter_readings WHERE regexp_full_match(ingestion_batch_id, '[0-9]{14}'))
SELECT event_id, device_id, "timestamp", ingestion_batch_id,
       CAST(floor((epoch_us("timestamp") - epoch_us(batch_end)) / 60000000.0) AS BIGINT)
           AS minutes_ahead
FROM r WHERE "timestamp" > batch_end
"""

SHIFTED_IDS_SQL = """
WITH t AS (
  SELECT DISTINCT event_id, device_id, "timestamp" FROM meter_readings
  WHERE event_id IS NOT NULL AND device_id IS NOT NULL AND "timestamp" IS NOT NULL)
SELECT event_id, device_id, CAST(count(*) AS BIGINT) AS times, min("timestamp") AS first_ts,
       max("timestamp") AS last_ts,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 3600000000.0 AS spread_hours
FROM t GROUP BY event_id, device_id HAVING count(*) >= 2
"""

FILE_COPY_PROFILE_SQL = """
WITH per_row AS (
  SELECT source_file, ingested_at, count(*) AS copies FROM meter_readings
  GROUP BY ingestion_batch_id, event_id, device_id, building_id, "timestamp",
           energy_consumption, temperature, status, ingested_at, source_file)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(sum(copies) - count(*) AS BIGINT) AS repeated_rows,
       CAST(max(copies) AS BIGINT) AS max_copies,
       CAST(count(DISTINCT ingested_at) AS BIGINT) AS arrivals
FROM per_row GROUP BY source_file
"""

HOUR_GAPS_SQL = f"""
WITH h AS (
  SELECT DISTINCT device_id, event_hour FROM ({HOURLY_SQL})
  WHERE device_id IS NOT NULL AND event_hour IS NOT NULL),
n AS (
  SELECT device_id, event_hour,
         lead(event_hour) OVER (PARTITION BY device_id ORDER BY event_hour) AS next_hour
  FROM h)
SELECT device_id, event_hour + INTERVAL 1 HOUR AS gap_start,
       CAST((epoch_us(next_hour) - epoch_us(event_hour)) // 3600000000 - 1 AS BIGINT) AS gap_hours
FROM n WHERE next_hour IS NOT NULL AND epoch_us(next_hour) - epoch_us(event_hour) > 3600000000
"""

LATE_ROW_DROPS_SQL = """
WITH per_arrival AS (
  SELECT ingested_at, max("timestamp") AS newest FROM meter_readings GROUP BY ingested_at),
marks AS (
  SELECT ingested_at,
         max(newest) OVER (ORDER BY ingested_at ASC NULLS LAST
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             - INTERVAL 48 HOUR AS watermark
  FROM per_arrival)
SELECT m.* FROM meter_readings m JOIN marks w ON m.ingested_at IS NOT DISTINCT FROM w.ingested_at
WHERE m."timestamp" < w.watermark
"""

EXPORT_ROUND_TRIP_SQL = "SELECT * FROM meter_readings"

STAMP_LINEAGE_SQL = """
SELECT '20260302000000' AS ingestion_batch_id,
       device_id || '_' || strftime("timestamp" AT TIME ZONE 'UTC', '%Y%m%d%H%M') AS event_id,
       device_id, building_id, "timestamp", energy_consumption, temperature, status,
       TIMESTAMPTZ '2026-03-02 00:45:00+00' AS ingested_at,
       'iot_energy_20260302000000.jsonl' AS source_file
FROM meter_readings WHERE device_id IS NOT NULL AND "timestamp" IS NOT NULL
"""
