"""Reference SQL (DuckDB dialect) for the jobs of ``plans.usage``; tests compare both."""

from gridlake.plans.trends_sql import KNOWN_HOURS_SQL

MONTHLY_USE_SQL = f"""
WITH archive AS (SELECT DISTINCT building_id, device_id, event_hour, avg_energy_kwh FROM hourly_energy_archive
                 WHERE building_id IS NOT NULL AND device_id IS NOT NULL AND event_hour IS NOT NULL),
used AS (
  SELECT building_id, device_id, epoch_us(event_hour) // 3600000000 AS hour, 4 * avg_energy_kwh AS kwh FROM (
    SELECT * FROM archive
    UNION ALL
    SELECT building_id, device_id, event_hour, avg_energy_kwh FROM ({KNOWN_HOURS_SQL})
    ANTI JOIN archive USING (building_id, device_id, event_hour))),
typical AS (SELECT building_id, device_id, hour % 24 AS hour_of_day, median(kwh) AS typical FROM used GROUP BY ALL),
calendar AS (
  SELECT building_id, device_id, unnest(range(min(hour), max(hour) + 1)) AS hour FROM used GROUP BY building_id, device_id),
judged AS (
  SELECT c.building_id, c.hour, u.kwh, t.typical, u.kwh IS NULL OR (t.typical <> 0 AND u.kwh > 10 * t.typical) AS estimated
  FROM calendar c LEFT JOIN used u USING (building_id, device_id, hour)
  LEFT JOIN typical t ON t.building_id = c.building_id AND t.device_id = c.device_id AND t.hour_of_day = c.hour % 24),
hourly AS (
  SELECT building_id, make_timestamp(hour * 3600000000) AS start_at, sum(CASE WHEN estimated THEN typical ELSE kwh END) AS kwh,
         sum(CASE WHEN estimated THEN typical ELSE 0 END) AS estimated_kwh, count(*) FILTER (estimated) AS estimated_hours
  FROM judged WHERE kwh IS NOT NULL OR typical IS NOT NULL GROUP BY ALL)
SELECT building_id, CAST(date_trunc('month', start_at) AS DATE) AS month, sum(kwh) AS energy_kwh, sum(estimated_kwh) AS estimated_kwh,
       CAST(sum(estimated_hours) AS BIGINT) AS estimated_hours, max(kwh) AS peak_hour_kwh, arg_max(start_at, kwh) AS peak_hour
FROM hourly GROUP BY ALL
"""
