"""Reference SQL (DuckDB dialect) for the model jobs, over tables registered as views
under their names. Tests run these next to the Spark jobs and compare results.

Time columns are derived from epoch microseconds so the SQL does not depend
on the session time zone, as the jobs do not.
"""

# ASCII-only lower-casing: look-alike letters such as a dotted capital I must not match.
ASCII_LOWER_STATUS_SQL = "translate(status, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

STATUS_NORMALIZED_SQL = f"""CASE
    WHEN {ASCII_LOWER_STATUS_SQL} IN ('online', '1', 'true') THEN 'online'
    WHEN {ASCII_LOWER_STATUS_SQL} IN ('offline', '0', 'false') THEN 'offline'
    ELSE 'unknown' END"""

EVENT_SK_SQL = """md5(coalesce(event_id, '<null>') || '|' || coalesce(device_id, '<null>') || '|'
    || coalesce(CAST(epoch_us("timestamp") AS VARCHAR), '<null>'))"""



def staged_from(source: str) -> str:
    """Staging (deduplicated, cleaned) over the raw rows of ``source``, a relation or subquery."""
    return f"""
WITH ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY event_id, device_id, "timestamp"
      ORDER BY ingested_at DESC NULLS LAST, energy_consumption DESC NULLS LAST,
               temperature DESC NULLS LAST, status DESC NULLS LAST, building_id DESC NULLS LAST,
               ingestion_batch_id DESC NULLS LAST, source_file DESC NULLS LAST) AS rn
  FROM {source})
SELECT {EVENT_SK_SQL} AS event_sk,
       ingestion_batch_id, event_id, device_id, building_id,
       "timestamp" AS event_timestamp,
       DATE '1970-01-01' + CAST(epoch_us("timestamp") // 86400000000 AS INTEGER) AS event_date,
       CASE WHEN energy_consumption >= 0 THEN energy_consumption END AS energy_consumption_kwh,
       temperature AS temperature_celsius,
       {STATUS_NORMALIZED_SQL} AS status_normalized,
       ingested_at, source_file,
       coalesce(energy_consumption < 0, false) AS had_negative_energy,
       (energy_consumption IS NULL OR temperature IS NULL) AS had_null_metric
FROM ranked WHERE rn = 1
"""


STAGING_FULL_SQL = staged_from("meter_readings")

def hourly_from(staging: str) -> str:
    """Device hourly energy over the staging rows of ``staging``, a relation or subquery."""
    return f"""
WITH hours AS (
  SELECT building_id, device_id,
         to_timestamp((epoch_us(event_timestamp) // 3600000000) * 3600) AS event_hour,
         energy_consumption_kwh, temperature_celsius
  FROM {staging} WHERE energy_consumption_kwh IS NOT NULL)
SELECT building_id, device_id, event_hour,
       DATE '1970-01-01' + CAST(epoch_us(event_hour) // 86400000000 AS INTEGER) AS event_date,
       avg(energy_consumption_kwh) AS avg_energy_kwh,
       max(energy_consumption_kwh) AS peak_energy_kwh,
       avg(temperature_celsius) AS avg_temperature_celsius,
       CAST(count(*) AS BIGINT) AS events_in_hour
FROM hours GROUP BY building_id, device_id, event_hour
"""


def quality_from(staging: str) -> str:
    """Device daily quality over the staging rows of ``staging``."""
    return f"""
WITH counts AS (
  SELECT building_id, device_id, event_date,
         CAST(count(*) AS BIGINT) AS events_received,
         CAST(count(*) FILTER (WHERE had_negative_energy) AS BIGINT)
             AS invalid_negative_energy_events,
         CAST(count(*) FILTER (WHERE had_null_metric) AS BIGINT) AS null_metric_events,
         CAST(count(*) FILTER (WHERE status_normalized = 'offline') AS BIGINT) AS offline_events
  FROM {staging} GROUP BY building_id, device_id, event_date)
SELECT *, ((20000 * null_metric_events + events_received) // (2 * events_received)) / 10000.0
          AS null_ratio
FROM counts
"""


def kpis_from(hourly: str, quality: str) -> str:
    """Building KPIs from an hourly and a daily quality relation."""
    return f"""
WITH energy AS (
  SELECT building_id, event_date,
         avg(avg_energy_kwh) AS building_avg_energy_kwh,
         max(peak_energy_kwh) AS building_peak_energy_kwh,
         avg(avg_temperature_celsius) AS building_avg_temperature_celsius,
         CAST(sum(events_in_hour) AS BIGINT) AS total_events
  FROM {hourly} GROUP BY building_id, event_date),
defects AS (
  SELECT building_id, event_date,
         CAST(sum(invalid_negative_energy_events) AS BIGINT) AS invalid_negative_energy_events,
         CAST(sum(null_metric_events) AS BIGINT) AS null_metric_events,
         avg(null_ratio) AS avg_null_ratio,
         CAST(sum(offline_events) AS BIGINT) AS offline_events
  FROM {quality} GROUP BY building_id, event_date)
SELECT e.building_id, e.event_date, building_avg_energy_kwh, building_peak_energy_kwh,
       building_avg_temperature_celsius, total_events, invalid_negative_energy_events,
       null_metric_events, avg_null_ratio, offline_events
FROM energy e LEFT JOIN defects d
  ON e.building_id = d.building_id AND e.event_date = d.event_date
"""


HOURLY_SQL = hourly_from(f"({STAGING_FULL_SQL})")

DAILY_QUALITY_SQL = quality_from(f"({STAGING_FULL_SQL})")

KPIS_SQL = kpis_from(f"({HOURLY_SQL})", f"({DAILY_QUALITY_SQL})")

BASELINE_SQL = f"""
WITH hourly AS ({HOURLY_SQL})
SELECT building_id, device_id, CAST(count(*) AS BIGINT) AS hours,
       avg(avg_energy_kwh) AS mean_energy_kwh, stddev_samp(avg_energy_kwh) AS stddev_energy_kwh
FROM hourly WHERE building_id IS NOT NULL AND device_id IS NOT NULL
GROUP BY building_id, device_id
"""

ANOMALIES_SQL = f"""
WITH hourly AS ({HOURLY_SQL}),
baseline AS (
  SELECT building_id, device_id, avg(avg_energy_kwh) AS mean_energy_kwh,
         stddev_samp(avg_energy_kwh) AS stddev_energy_kwh
  FROM hourly WHERE building_id IS NOT NULL AND device_id IS NOT NULL
  GROUP BY building_id, device_id),
scored AS (
  SELECT h.building_id, h.device_id, h.event_date, h.event_hour, h.avg_energy_kwh,
         b.mean_energy_kwh, b.stddev_energy_kwh,
         (h.avg_energy_kwh - b.mean_energy_kwh) / nullif(b.stddev_energy_kwh, 0) AS z_score
  FROM hourly h LEFT JOIN baseline b
    ON h.building_id = b.building_id AND h.device_id = b.device_id)
SELECT *, coalesce(abs(z_score) >= 2, false) AS is_anomaly FROM scored
"""

ANOMALY_SUMMARY_SQL = f"""
WITH a AS ({ANOMALIES_SQL})
SELECT building_id, event_date, CAST(count(*) AS BIGINT) AS scored_hours,
       CAST(count(*) FILTER (WHERE is_anomaly) AS BIGINT) AS anomalous_hours,
       CAST(count(DISTINCT CASE WHEN is_anomaly THEN device_id END) AS BIGINT)
           AS anomalous_devices,
       max(abs(z_score)) AS max_abs_z
FROM a GROUP BY building_id, event_date
"""

TOP_ANOMALOUS_SQL = f"""
WITH a AS ({ANOMALIES_SQL}),
c AS (
  SELECT building_id, device_id, CAST(count(*) AS BIGINT) AS anomalous_hours,
         max(abs(z_score)) AS max_abs_z
  FROM a WHERE is_anomaly AND building_id IS NOT NULL AND device_id IS NOT NULL
  GROUP BY building_id, device_id)
SELECT CAST(row_number() OVER (ORDER BY anomalous_hours DESC, device_id, building_id) AS BIGINT)
           AS rank, building_id, device_id, anomalous_hours, max_abs_z
FROM c ORDER BY rank LIMIT 10
"""

SCORECARD_SQL = f"""
WITH q AS ({DAILY_QUALITY_SQL}),
s AS (
  SELECT building_id, device_id, CAST(count(*) AS BIGINT) AS days,
         CAST(sum(events_received) AS BIGINT) AS events_received,
         CAST(sum(invalid_negative_energy_events) AS BIGINT) AS invalid_negative_energy_events,
         CAST(sum(null_metric_events) AS BIGINT) AS null_metric_events,
         CAST(sum(offline_events) AS BIGINT) AS offline_events,
         CAST(count(*) FILTER (WHERE null_ratio > 0.15) AS BIGINT) AS days_over_threshold
  FROM q GROUP BY building_id, device_id)
SELECT building_id, device_id, days, events_received, invalid_negative_energy_events,
       null_metric_events, offline_events,
       ((20000 * null_metric_events + events_received) // (2 * events_received)) / 10000.0
           AS null_ratio,
       days_over_threshold
FROM s
"""

LATEST_STATUS_SQL = f"""
WITH staging AS ({STAGING_FULL_SQL}),
r AS (
  SELECT *, row_number() OVER (PARTITION BY device_id
      ORDER BY event_timestamp DESC NULLS LAST, ingested_at DESC NULLS LAST,
               event_sk DESC NULLS LAST) AS rn
  FROM staging)
SELECT device_id, building_id, status_normalized, event_timestamp AS observed_at
FROM r WHERE rn = 1
"""

NULL_RATIO_CHECK_SQL = f"""
WITH q AS ({DAILY_QUALITY_SQL}) SELECT * FROM q WHERE null_ratio > 0.15
"""

NOT_NULL_STAGING_SQL = f"""
WITH s AS ({STAGING_FULL_SQL})
SELECT event_sk, 'event_sk' AS column_name FROM s WHERE event_sk IS NULL
UNION ALL SELECT event_sk, 'device_id' FROM s WHERE device_id IS NULL
UNION ALL SELECT event_sk, 'building_id' FROM s WHERE building_id IS NULL
UNION ALL SELECT event_sk, 'event_timestamp' FROM s WHERE event_timestamp IS NULL
"""

EVENT_SURROGATE_KEYS_SQL = f"""
SELECT DISTINCT event_id, device_id, "timestamp", {EVENT_SK_SQL} AS event_sk FROM meter_readings
"""

STATUS_SPELLINGS_SQL = f"""
SELECT status, {STATUS_NORMALIZED_SQL} AS status_normalized, CAST(count(*) AS BIGINT) AS readings
FROM meter_readings GROUP BY status
"""

LOAD_PROFILE_SQL = f"""
SELECT building_id,
       CAST((epoch_us(event_hour) % 86400000000) // 3600000000 AS INTEGER) AS hour_of_day,
       avg(avg_energy_kwh) AS mean_energy_kwh, max(peak_energy_kwh) AS peak_energy_kwh,
       CAST(count(*) AS BIGINT) AS device_hours, CAST(count(DISTINCT device_id) AS BIGINT) AS devices
FROM ({HOURLY_SQL}) WHERE event_hour IS NOT NULL
GROUP BY building_id, hour_of_day
"""
