"""Reference SQL (DuckDB dialect) for ``plans.refresh``; tests compare both."""

from gridlake.plans.ingest_sql import LOADED_ROWS_SQL
from gridlake.plans.models_sql import HOURLY_SQL, hourly_from, staged_from
from gridlake.schemas import RAW_COLUMNS

_COLUMNS = ", ".join(f'"{c}"' for c in RAW_COLUMNS)
RAW_AFTER_LOAD_SQL = f"(SELECT {_COLUMNS} FROM meter_readings UNION ALL SELECT {_COLUMNS} FROM ({LOADED_ROWS_SQL}))"

REFRESH_SQL = f"""
WITH old AS ({HOURLY_SQL}),
new AS ({hourly_from(f"({staged_from(RAW_AFTER_LOAD_SQL)})")}),
compared AS (
  SELECT coalesce(n.building_id, o.building_id) AS building_id, coalesce(n.device_id, o.device_id) AS device_id,
         n.events_in_hour IS NOT NULL AND o.events_in_hour IS NULL AS added,
         n.events_in_hour IS NULL AS removed,
         coalesce(abs(o.avg_energy_kwh - n.avg_energy_kwh)
                  > 1e-9 * greatest(abs(o.avg_energy_kwh), abs(n.avg_energy_kwh)), false) AS changed
  FROM old o FULL JOIN new n ON o.building_id IS NOT DISTINCT FROM n.building_id
    AND o.device_id IS NOT DISTINCT FROM n.device_id AND o.event_hour IS NOT DISTINCT FROM n.event_hour),
counted AS (
  SELECT building_id, device_id, CAST(count(*) FILTER (WHERE added) AS BIGINT) AS hours_added,
         CAST(count(*) FILTER (WHERE removed) AS BIGINT) AS hours_removed,
         CAST(count(*) FILTER (WHERE changed) AS BIGINT) AS hours_changed
  FROM compared WHERE building_id IS NOT NULL AND device_id IS NOT NULL AND (added OR removed OR changed) GROUP BY ALL),
baseline AS (
  SELECT building_id, device_id, CAST(count(*) AS BIGINT) AS hours, avg(avg_energy_kwh) AS mean, stddev_samp(avg_energy_kwh) AS deviation
  FROM new GROUP BY ALL)
SELECT c.*, coalesce(hours, 0) AS hours, mean AS mean_energy_kwh, CASE WHEN deviation < 1e-9 THEN 0 ELSE deviation END AS stddev_energy_kwh
FROM counted c LEFT JOIN baseline b ON c.building_id = b.building_id AND c.device_id = b.device_id
"""

WITHDRAW_SQL = f"""
WITH old AS ({staged_from("meter_readings")}),
new AS ({staged_from("(SELECT * FROM meter_readings WHERE ingestion_batch_id <> '20260215000000')")}),
shown AS (
  SELECT o.event_date, count(*) FILTER (WHERE n.event_sk IS NULL) AS removed, count(n.event_sk) AS restored
  FROM old o LEFT JOIN new n ON o.event_sk = n.event_sk WHERE o.ingestion_batch_id = '20260215000000' GROUP BY o.event_date)
SELECT event_date, CAST(removed AS BIGINT) AS readings_removed, CAST(restored AS BIGINT) AS readings_restored,
       CAST((SELECT count(*) FROM new n WHERE n.event_date IS NOT DISTINCT FROM s.event_date) AS BIGINT) AS readings_left
FROM shown s
"""
