"""Reference SQL (DuckDB dialect) for the jobs of ``plans.trends``; tests compare both."""

from gridlake.plans.ingest_sql import PARSED_SQL, REJECTED_FILES_SQL
from gridlake.plans.models_sql import ANOMALIES_SQL, DAILY_QUALITY_SQL, HOURLY_SQL
from gridlake.schemas import RAW_COLUMNS

EPISODES_SQL = f"""
WITH flagged AS (
  SELECT building_id, device_id, event_hour, z_score, epoch_us(event_hour) // 3600000000 AS hour
  FROM ({ANOMALIES_SQL}) WHERE is_anomaly AND event_hour IS NOT NULL),
starts AS (
  SELECT *, CASE WHEN lag(hour) OVER (PARTITION BY building_id, device_id ORDER BY hour) = hour - 1 THEN 0 ELSE 1 END AS opens
  FROM flagged),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY building_id, device_id ORDER BY hour) AS episode FROM starts)
SELECT building_id, device_id, min(event_hour) AS episode_start, max(event_hour) AS episode_end,
       CAST(count(*) AS BIGINT) AS hours,
       CASE WHEN max(z_score) >= -min(z_score) THEN max(z_score) ELSE min(z_score) END AS peak_z_score,
       CAST(max((SELECT count(DISTINCT f.device_id) FROM flagged f
                 WHERE f.building_id = n.building_id AND f.hour = n.hour)) AS BIGINT) AS devices_affected
FROM numbered n GROUP BY building_id, device_id, episode
"""

KNOWN_HOURS_SQL = f"""SELECT * FROM ({HOURLY_SQL})
WHERE building_id IS NOT NULL AND device_id IS NOT NULL AND event_hour IS NOT NULL"""

HOUR_OF_DAY_SQL = f"""
WITH hours AS (SELECT *, (epoch_us(event_hour) // 3600000000) % 24 AS hour_of_day FROM ({KNOWN_HOURS_SQL})),
medians AS (
  SELECT building_id, device_id, hour_of_day, median(avg_energy_kwh) AS middle FROM hours GROUP BY ALL),
distances AS (
  SELECT building_id, device_id, hour_of_day, any_value(middle) AS middle, median(abs(avg_energy_kwh - middle)) AS mad
  FROM hours JOIN medians USING (building_id, device_id, hour_of_day) GROUP BY ALL),
scored AS (
  SELECT *, CASE WHEN mad >= 1e-9 THEN (avg_energy_kwh - middle) / (1.4826 * mad) END AS score
  FROM hours JOIN distances USING (building_id, device_id, hour_of_day))
SELECT building_id, device_id, event_hour, avg_energy_kwh, middle AS median_energy_kwh, mad AS mad_energy_kwh,
       score AS robust_score, coalesce(abs(score) >= 2, false) AS is_anomaly
FROM scored
"""

QUALITY_TREND_SQL = f"""
WITH days AS (
  SELECT building_id, event_date, sum(events_received) AS n, sum(null_metric_events) AS missing, sum(offline_events) AS off
  FROM ({DAILY_QUALITY_SQL}) WHERE building_id IS NOT NULL AND event_date IS NOT NULL GROUP BY ALL),
recent AS (
  SELECT a.building_id, a.event_date, count(*) AS days, sum(b.n) AS n, sum(b.missing) AS missing, sum(b.off) AS off
  FROM days a JOIN days b ON a.building_id = b.building_id AND b.event_date BETWEEN a.event_date - 6 AND a.event_date
  GROUP BY ALL)
SELECT building_id, event_date, CAST(days AS BIGINT) AS days_with_readings, CAST(n AS BIGINT) AS events_received,
       ((20000 * missing + n) // (2 * n)) / 10000.0 AS null_ratio_7d, ((20000 * off + n) // (2 * n)) / 10000.0 AS offline_share_7d
FROM recent
"""

DRIFT_SQL = f"""
WITH archive AS (SELECT DISTINCT building_id, device_id, event_hour, avg_energy_kwh FROM hourly_energy_archive
                 WHERE building_id IS NOT NULL AND device_id IS NOT NULL AND event_hour IS NOT NULL),
hours AS (
  SELECT * FROM archive
  UNION ALL
  SELECT building_id, device_id, event_hour, avg_energy_kwh FROM ({KNOWN_HOURS_SQL})
  ANTI JOIN archive USING (building_id, device_id, event_hour)),
weeks AS (
  SELECT building_id, device_id,
         DATE '1970-01-05' + CAST(7 * ((epoch_us(event_hour) // 86400000000 - 4) // 7) AS INTEGER) AS week_start,
         CAST(count(*) AS BIGINT) AS hours, avg(avg_energy_kwh) AS mean, stddev_samp(avg_energy_kwh) AS deviation
  FROM hours GROUP BY ALL),
compared AS (
  SELECT w.*, p.mean AS previous, CASE WHEN p.deviation >= 1e-9 THEN (w.mean - p.mean) / p.deviation END AS score
  FROM weeks w LEFT JOIN weeks p
    ON w.building_id = p.building_id AND w.device_id = p.device_id AND w.week_start = p.week_start + 7)
SELECT building_id, device_id, week_start, hours, mean AS mean_energy_kwh, previous AS previous_mean_energy_kwh,
       round(mean - previous, 6) AS change_kwh, score AS shift_score, coalesce(abs(score) >= 2, false) AS is_shifted
FROM compared
"""

_COLUMNS = ", ".join(f'"{c}"' for c in RAW_COLUMNS)
_SAME = " AND ".join(f'd."{c}" IS NOT DISTINCT FROM h."{c}"' for c in RAW_COLUMNS)

REPEATED_DELIVERIES_SQL = f"""
WITH parsed AS ({PARSED_SQL}),
delivered AS (
  SELECT file_name, {_COLUMNS}, count(*) AS sent FROM parsed
  WHERE file_name NOT IN (SELECT source_file FROM ({REJECTED_FILES_SQL})) GROUP BY ALL),
held AS (SELECT {_COLUMNS}, count(*) AS held FROM meter_readings GROUP BY ALL),
files AS (
  SELECT d.file_name AS source_file, CAST(sum(sent) AS BIGINT) AS delivered_rows,
         CAST(sum(least(sent, coalesce(held, 0))) AS BIGINT) AS rows_in_raw
  FROM delivered d LEFT JOIN held h ON {_SAME} GROUP BY d.file_name)
SELECT *, CASE WHEN rows_in_raw = 0 THEN 'new' WHEN rows_in_raw = delivered_rows THEN 'repeated' ELSE 'partial' END AS delivery
FROM files
"""
