"""Reference SQL (DuckDB dialect) for the incremental staging and check jobs."""

from gridlake.plans.models_sql import (
    STAGING_FULL_SQL,
    hourly_from,
    kpis_from,
    quality_from,
    staged_from,
)

STAGING_COLUMNS_SQL = """event_sk, ingestion_batch_id, event_id, device_id, building_id,
    event_timestamp, event_date, energy_consumption_kwh, temperature_celsius,
    status_normalized, ingested_at, source_file, had_negative_energy, had_null_metric"""

MARK_SQL = """(SELECT coalesce(max(event_timestamp), TIMESTAMPTZ '1970-01-01 00:00:00+00')
     FROM staged_readings)"""

WINDOW_ROWS_SQL = f"""
SELECT * FROM meter_readings WHERE "timestamp" >= {MARK_SQL} - INTERVAL 48 HOUR
"""

INCREMENTAL_SOURCE_SQL = staged_from(f"({WINDOW_ROWS_SQL})")

INCREMENTAL_SQL = f"""
WITH source AS ({INCREMENTAL_SOURCE_SQL})
SELECT {STAGING_COLUMNS_SQL} FROM staged_readings t
WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.event_sk = t.event_sk)
UNION ALL
SELECT {STAGING_COLUMNS_SQL} FROM source
"""

HIGH_WATER_MARK_SQL = f"""
SELECT {MARK_SQL} AS high_water_mark, {MARK_SQL} - INTERVAL 48 HOUR AS cutoff
"""

TOUCHED_DATES_SQL = f"""
WITH source AS ({INCREMENTAL_SOURCE_SQL}),
new_target AS ({INCREMENTAL_SQL}),
counted AS (
  SELECT s.event_date,
         CAST(count(*) FILTER (WHERE t.event_sk IS NOT NULL) AS BIGINT) AS rows_replaced,
         CAST(count(*) FILTER (WHERE t.event_sk IS NULL) AS BIGINT) AS rows_inserted
  FROM source s LEFT JOIN (SELECT DISTINCT event_sk FROM staged_readings) t
    ON s.event_sk = t.event_sk
  GROUP BY s.event_date)
SELECT c.event_date, rows_replaced, rows_inserted,
       (SELECT CAST(count(*) AS BIGINT) FROM new_target n
         WHERE n.event_date IS NOT DISTINCT FROM c.event_date) AS rows_after
FROM counted c
"""

MISSED_LATE_SQL = f"""
WITH full_build AS ({STAGING_FULL_SQL}), inc AS ({INCREMENTAL_SQL})
SELECT event_sk, device_id, event_timestamp, ingested_at,
       (epoch_us(ingested_at) - epoch_us(event_timestamp)) / 3600000000.0 AS lag_hours
FROM full_build f WHERE NOT EXISTS (SELECT 1 FROM inc i WHERE i.event_sk = f.event_sk)
"""

FULL_DIFF_SQL = f"""
WITH l AS ({INCREMENTAL_SQL}), r AS ({STAGING_FULL_SQL})
SELECT coalesce(l.event_sk, r.event_sk) AS event_sk,
       CASE WHEN r.event_sk IS NULL THEN 'incremental_only'
            WHEN l.event_sk IS NULL THEN 'full_only'
            ELSE 'different' END AS side,
       CASE WHEN l.event_sk IS NOT NULL THEN l.event_date ELSE r.event_date END AS event_date
FROM l FULL OUTER JOIN r ON l.event_sk = r.event_sk
WHERE l.event_sk IS NULL OR r.event_sk IS NULL
   OR l.ingestion_batch_id IS DISTINCT FROM r.ingestion_batch_id
   OR l.event_id IS DISTINCT FROM r.event_id
   OR l.device_id IS DISTINCT FROM r.device_id
   OR l.building_id IS DISTINCT FROM r.building_id
   OR l.event_timestamp IS DISTINCT FROM r.event_timestamp
   OR l.event_date IS DISTINCT FROM r.event_date
   OR l.energy_consumption_kwh IS DISTINCT FROM r.energy_consumption_kwh
   OR l.temperature_celsius IS DISTINCT FROM r.temperature_celsius
   OR l.status_normalized IS DISTINCT FROM r.status_normalized
   OR l.ingested_at IS DISTINCT FROM r.ingested_at
   OR l.source_file IS DISTINCT FROM r.source_file
   OR l.had_negative_energy IS DISTINCT FROM r.had_negative_energy
   OR l.had_null_metric IS DISTINCT FROM r.had_null_metric
"""

REBUILD_DATES_SQL = f"""
WITH rebuilt AS (
  SELECT * FROM ({STAGING_FULL_SQL})
  WHERE event_date BETWEEN DATE '2026-02-01' AND DATE '2026-02-02')
SELECT {STAGING_COLUMNS_SQL} FROM staged_readings t
WHERE (event_date IS NULL OR event_date NOT BETWEEN DATE '2026-02-01' AND DATE '2026-02-02')
  AND NOT EXISTS (SELECT 1 FROM rebuilt r WHERE r.event_sk = t.event_sk)
UNION ALL
SELECT {STAGING_COLUMNS_SQL} FROM rebuilt
"""

SYNC_SCHEMA_SQL = f"""
WITH source AS ({INCREMENTAL_SOURCE_SQL})
SELECT event_sk, ingestion_batch_id, event_id, device_id, building_id, event_timestamp,
       event_date, energy_consumption_kwh, temperature_celsius, status_normalized, ingested_at,
       source_file, had_negative_energy, CAST(NULL AS BOOLEAN) AS had_null_metric
FROM staged_readings t
WHERE NOT EXISTS (SELECT 1 FROM source s WHERE s.event_sk = t.event_sk)
UNION ALL
SELECT {STAGING_COLUMNS_SQL} FROM source
"""

NON_NEGATIVE_CHECK_SQL = f"""
WITH s AS ({INCREMENTAL_SQL})
SELECT event_sk, energy_consumption_kwh FROM s WHERE energy_consumption_kwh < 0
"""

UNIQUE_SK_CHECK_SQL = f"""
WITH s AS ({INCREMENTAL_SQL})
SELECT event_sk, CAST(count(*) AS BIGINT) AS occurrences FROM s
WHERE event_sk IS NOT NULL GROUP BY event_sk HAVING count(*) > 1
"""

ACCEPTED_STATUS_CHECK_SQL = f"""
WITH s AS ({INCREMENTAL_SQL})
SELECT event_sk, status_normalized FROM s
WHERE status_normalized IS NOT NULL AND status_normalized NOT IN ('online', 'offline', 'unknown')
"""


def as_of_sql(logical_date: str) -> str:
    """The run clock of the run scheduled on ``logical_date`` (yyyy-mm-dd)."""
    return f"(SELECT as_of FROM run_schedule WHERE logical_date = DATE '{logical_date}')"


RECENT_DATA_CHECK_SQL = f"""
WITH s AS ({INCREMENTAL_SQL}),
latest AS (SELECT max(event_timestamp) AS latest_event_timestamp FROM s)
SELECT latest_event_timestamp FROM latest
WHERE latest_event_timestamp < {as_of_sql('2026-03-01')} - INTERVAL 6 HOUR
"""

SOURCE_FRESHNESS_SQL = """
WITH latest AS (
  SELECT r.run_id, r.as_of, max(m.ingested_at) AS latest_ingested_at
  FROM run_schedule r LEFT JOIN meter_readings m ON m.ingested_at <= r.as_of
  GROUP BY r.run_id, r.as_of),
aged AS (
  SELECT *, (epoch_us(as_of) - epoch_us(latest_ingested_at)) / 3600000000.0 AS age_hours
  FROM latest)
SELECT run_id, as_of, latest_ingested_at, age_hours,
       CASE WHEN age_hours <= 6 THEN 'pass' WHEN age_hours <= 12 THEN 'warn' ELSE 'error' END
           AS freshness
FROM aged
"""

BUILDING_FRESHNESS_SQL = f"""
WITH latest AS (
  SELECT building_id, max("timestamp") AS latest_event_timestamp,
         max(ingested_at) AS latest_ingested_at
  FROM meter_readings
  WHERE building_id IS NOT NULL AND ingested_at IS NOT NULL
    AND ingested_at <= {as_of_sql('2026-02-27')}
  GROUP BY building_id),
aged AS (
  SELECT *, (epoch_us({as_of_sql('2026-02-27')}) - epoch_us(latest_ingested_at)) / 3600000000.0
             AS arrival_age_hours
  FROM latest)
SELECT building_id, latest_event_timestamp, latest_ingested_at, arrival_age_hours,
       CASE WHEN arrival_age_hours <= 6 THEN 'pass' WHEN arrival_age_hours <= 12 THEN 'warn'
            ELSE 'error' END AS freshness
FROM aged
"""

_S = f"({INCREMENTAL_SQL})"

DATA_QUALITY_CHECKS_SQL = f"""
WITH s AS ({INCREMENTAL_SQL}),
hourly AS ({hourly_from(_S)}),
quality AS ({quality_from(_S)}),
kpis AS ({kpis_from('hourly', 'quality')}),
counts AS (
  SELECT 'not_null_stg_event_sk' AS check_name,
         (SELECT count(*) FROM s WHERE event_sk IS NULL) AS failures
  UNION ALL SELECT 'not_null_stg_device_id', (SELECT count(*) FROM s WHERE device_id IS NULL)
  UNION ALL SELECT 'not_null_stg_building_id',
         (SELECT count(*) FROM s WHERE building_id IS NULL)
  UNION ALL SELECT 'not_null_stg_event_timestamp',
         (SELECT count(*) FROM s WHERE event_timestamp IS NULL)
  UNION ALL SELECT 'unique_stg_event_sk',
         (SELECT count(*) FROM (SELECT event_sk FROM s WHERE event_sk IS NOT NULL
                                GROUP BY event_sk HAVING count(*) > 1))
  UNION ALL SELECT 'accepted_values_stg_status_normalized',
         (SELECT count(*) FROM s WHERE status_normalized IS NOT NULL
            AND status_normalized NOT IN ('online', 'offline', 'unknown'))
  UNION ALL SELECT 'not_null_hourly_event_hour',
         (SELECT count(*) FROM hourly WHERE event_hour IS NULL)
  UNION ALL SELECT 'not_null_kpi_building_id',
         (SELECT count(*) FROM kpis WHERE building_id IS NULL)
  UNION ALL SELECT 'not_null_kpi_event_date',
         (SELECT count(*) FROM kpis WHERE event_date IS NULL)
  UNION ALL SELECT 'assert_non_negative_energy',
         (SELECT count(*) FROM s WHERE energy_consumption_kwh < 0)
  UNION ALL SELECT 'assert_null_ratio_threshold',
         (SELECT count(*) FROM quality WHERE null_ratio > 0.15)
  UNION ALL SELECT 'assert_recent_data',
         (SELECT count(*) FROM (SELECT max(event_timestamp) AS m FROM s)
           WHERE m < {as_of_sql('2026-02-27')} - INTERVAL 6 HOUR))
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM counts
"""

BUILD_MODELS_SQL = f"""
WITH s AS ({INCREMENTAL_SQL}),
hourly AS ({hourly_from(_S)}),
quality AS ({quality_from(_S)}),
kpis AS ({kpis_from('hourly', 'quality')})
SELECT 'staging' AS model_name, CAST(count(*) AS BIGINT) AS row_count FROM s
UNION ALL SELECT 'device_hourly_energy', CAST(count(*) AS BIGINT) FROM hourly
UNION ALL SELECT 'device_daily_quality', CAST(count(*) AS BIGINT) FROM quality
UNION ALL SELECT 'building_energy_kpis', CAST(count(*) AS BIGINT) FROM kpis
UNION ALL SELECT 'energy_anomalies', CAST(count(*) AS BIGINT) FROM hourly
"""
