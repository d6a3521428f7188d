"""Reference SQL (DuckDB dialect) for the status history jobs."""

from gridlake.plans.models_sql import LATEST_STATUS_SQL, STAGING_FULL_SQL
from gridlake.plans.staging_sql import as_of_sql

AS_OF_SQL = as_of_sql("2026-02-27")

SNAPSHOT_SQL = f"""
WITH hist AS (
  SELECT DISTINCT ON (device_id, valid_from) * FROM status_history),
cur AS (SELECT * FROM ({LATEST_STATUS_SQL}) WHERE device_id IS NOT NULL),
open_v AS (SELECT device_id, status_normalized AS open_status FROM hist WHERE valid_to IS NULL),
changed AS (
  SELECT c.*, o.device_id IS NOT NULL AS had_open FROM cur c LEFT JOIN open_v o
    ON c.device_id = o.device_id
  WHERE o.device_id IS NULL OR c.status_normalized IS DISTINCT FROM o.open_status)
SELECT h.device_id, h.building_id, h.status_normalized, h.observed_at, h.valid_from,
       CASE WHEN h.valid_to IS NULL AND h.device_id IN
                 (SELECT device_id FROM changed WHERE had_open)
            THEN {AS_OF_SQL} ELSE h.valid_to END AS valid_to
FROM hist h
UNION ALL
SELECT device_id, building_id, status_normalized, observed_at, {AS_OF_SQL} AS valid_from,
       CAST(NULL AS TIMESTAMPTZ) AS valid_to
FROM changed
"""

CURRENT_STATUS_SQL = f"""
SELECT device_id, building_id, status_normalized, observed_at, valid_from
FROM ({SNAPSHOT_SQL}) WHERE valid_to IS NULL
"""

STATUS_AS_OF_SQL = """
WITH valid AS (
  SELECT * FROM status_history
  WHERE valid_from <= TIMESTAMPTZ '2026-02-02 12:00:00+00'
    AND (valid_to IS NULL OR TIMESTAMPTZ '2026-02-02 12:00:00+00' < valid_to)),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id
      ORDER BY valid_from DESC, building_id DESC NULLS LAST,
               status_normalized DESC NULLS LAST) AS rn
  FROM valid)
SELECT device_id, building_id, status_normalized, valid_from FROM ranked WHERE rn = 1
"""

OFFLINE_REPORT_SQL = f"""
SELECT device_id, building_id, status_normalized, observed_at,
       (epoch_us({AS_OF_SQL}) - epoch_us(observed_at)) / 3600000000.0 AS hours_since_observed
FROM ({LATEST_STATUS_SQL})
WHERE device_id IS NOT NULL AND status_normalized IS DISTINCT FROM 'online'
"""

TRANSITIONS_SQL = f"""
WITH s AS (
  SELECT * FROM ({STAGING_FULL_SQL})
  WHERE device_id IS NOT NULL AND event_timestamp IS NOT NULL),
o AS (
  SELECT device_id, event_sk, event_timestamp, status_normalized AS to_status,
         lag(status_normalized) OVER w AS from_status, row_number() OVER w AS rn
  FROM s WINDOW w AS (PARTITION BY device_id ORDER BY event_timestamp, ingested_at, event_sk))
SELECT device_id, event_sk, event_timestamp, from_status, to_status FROM o
WHERE rn > 1 AND from_status IS DISTINCT FROM to_status
"""

FLIP_COUNTS_SQL = f"""
SELECT device_id,
       DATE '1970-01-01' + CAST(epoch_us(event_timestamp) // 86400000000 AS INTEGER) AS event_date,
       CAST(count(*) AS BIGINT) AS transitions,
       CAST(count(*) FILTER (WHERE to_status = 'offline') AS BIGINT) AS to_offline,
       CAST(count(*) FILTER (WHERE to_status = 'online') AS BIGINT) AS to_online
FROM ({TRANSITIONS_SQL}) GROUP BY ALL
"""
