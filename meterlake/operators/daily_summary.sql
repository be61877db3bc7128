-- All report figures per meter and local day (fixed +01:00 days).
WITH b AS (
  SELECT *, CAST(timestamp + INTERVAL 1 HOUR AS DATE) AS local_date FROM meter_readings
),
r AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY meter_id, local_date ORDER BY timestamp) AS f,
    ROW_NUMBER() OVER (PARTITION BY meter_id, local_date ORDER BY timestamp DESC) AS l
  FROM b
),
s AS (
  SELECT meter_id, local_date, MAX(active_power_w) AS peak_power_w, MIN(active_power_w) AS min_power_w,
    CAST(AVG(active_power_w) AS DOUBLE) AS mean_power_w, COUNT(*) AS readings, COUNT(active_power_w) AS power_readings
  FROM b GROUP BY ALL
)
SELECT s.meter_id, s.local_date, z.active_power_w AS current_power_w, s.peak_power_w, s.min_power_w, s.mean_power_w,
  CAST(z.total_power_import_kwh - a.total_power_import_kwh AS DECIMAL(11,3)) AS import_kwh,
  CAST(z.total_power_export_kwh - a.total_power_export_kwh AS DECIMAL(11,3)) AS export_kwh,
  s.readings, s.power_readings
FROM s
JOIN r a ON a.meter_id = s.meter_id AND a.local_date = s.local_date AND a.f = 1
JOIN r z ON z.meter_id = s.meter_id AND z.local_date = s.local_date AND z.l = 1
