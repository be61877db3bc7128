-- Import and export per meter and local day (fixed +01:00 days): last minus first counter value.
WITH b AS (
  SELECT *, CAST(timestamp + INTERVAL 1 HOUR AS DATE) AS local_date FROM meter_readings
),
r AS (
  SELECT *,
    ROW_NUMBER() OVER (PARTITION BY meter_id, local_date ORDER BY timestamp) AS f,
    ROW_NUMBER() OVER (PARTITION BY meter_id, local_date ORDER BY timestamp DESC) AS l,
    COUNT(*) OVER (PARTITION BY meter_id, local_date) AS n
  FROM b
)
SELECT a.meter_id, a.local_date,
  CAST(z.total_power_import_kwh - a.total_power_import_kwh AS DECIMAL(11,3)) AS import_kwh,
  CAST(z.total_power_export_kwh - a.total_power_export_kwh AS DECIMAL(11,3)) AS export_kwh,
  a.n AS readings
FROM r a JOIN r z ON a.meter_id = z.meter_id AND a.local_date = z.local_date
WHERE a.f = 1 AND z.l = 1
