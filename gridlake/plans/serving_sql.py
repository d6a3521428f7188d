"""Reference SQL (DuckDB dialect) for the jobs of ``plans.serving``; tests compare both."""

from gridlake.plans.models_sql import ANOMALIES_SQL, DAILY_QUALITY_SQL, KPIS_SQL, LATEST_STATUS_SQL, hourly_from, kpis_from, quality_from, staged_from
from gridlake.plans.refresh_sql import RAW_AFTER_LOAD_SQL
from gridlake.plans.staging_sql import BUILDING_FRESHNESS_SQL

OVERVIEW_SQL = f"""
WITH kpis AS ({KPIS_SQL}),
flagged AS (SELECT building_id, count(*) AS n FROM ({ANOMALIES_SQL}) WHERE is_anomaly AND event_date = DATE '2026-02-26' GROUP BY 1),
devices AS (SELECT building_id, count(*) AS n, count(*) FILTER (WHERE status_normalized <> 'online') AS off
            FROM ({LATEST_STATUS_SQL}) WHERE device_id IS NOT NULL GROUP BY 1),
fresh AS ({BUILDING_FRESHNESS_SQL}),
buildings AS (SELECT DISTINCT building_id FROM meter_readings WHERE building_id IS NOT NULL)
SELECT b.building_id, k.building_avg_energy_kwh AS avg_energy_kwh, k.building_peak_energy_kwh AS peak_energy_kwh,
       (SELECT avg(building_avg_energy_kwh) FROM kpis w WHERE w.building_id = b.building_id
          AND w.event_date BETWEEN DATE '2026-02-19' AND DATE '2026-02-25') AS week_before_avg_energy_kwh,
       CAST(coalesce(f.n, 0) AS BIGINT) AS anomalous_hours, CAST(coalesce(d.n, 0) AS BIGINT) AS devices,
       CAST(coalesce(d.off, 0) AS BIGINT) AS devices_not_online, fresh.freshness
FROM buildings b LEFT JOIN kpis k ON k.building_id = b.building_id AND k.event_date = DATE '2026-02-26'
LEFT JOIN flagged f ON f.building_id = b.building_id LEFT JOIN devices d ON d.building_id = b.building_id
LEFT JOIN fresh ON fresh.building_id = b.building_id
"""

_STAGED_AFTER = f"({staged_from(RAW_AFTER_LOAD_SQL)})"
_QUALITY_AFTER = quality_from(_STAGED_AFTER)

CHECKED_KPIS_SQL = f"""
WITH old AS ({KPIS_SQL}), new AS ({kpis_from(f"({hourly_from(_STAGED_AFTER)})", f"({_QUALITY_AFTER})")}),
old_bad AS (SELECT DISTINCT building_id, event_date FROM ({DAILY_QUALITY_SQL}) WHERE null_ratio > 0.15),
new_bad AS (SELECT DISTINCT building_id, event_date FROM ({_QUALITY_AFTER}) WHERE null_ratio > 0.15),
good_old AS (SELECT * FROM old ANTI JOIN old_bad USING (building_id, event_date)),
judged AS (
  SELECT n.*, n.building_id IS NOT NULL AND n.event_date IS NOT NULL AND b.building_id IS NULL AS passes
  FROM new n LEFT JOIN new_bad b ON n.building_id = b.building_id AND n.event_date = b.event_date)
SELECT j.building_id, j.event_date,
       CASE WHEN passes THEN 'published' WHEN o.building_id IS NOT NULL THEN 'kept' ELSE 'held' END AS decision,
       CASE WHEN passes THEN j.building_avg_energy_kwh ELSE o.building_avg_energy_kwh END AS building_avg_energy_kwh,
       CASE WHEN passes THEN j.building_peak_energy_kwh ELSE o.building_peak_energy_kwh END AS building_peak_energy_kwh,
       CASE WHEN passes THEN j.total_events ELSE o.total_events END AS total_events
FROM judged j LEFT JOIN good_old o ON j.building_id = o.building_id AND j.event_date = o.event_date
"""
