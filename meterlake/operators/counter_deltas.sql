-- Interval import and export per reading from the cumulative counters, with the reading's position.
WITH d AS (
  SELECT meter_id, timestamp,
    ROW_NUMBER() OVER (PARTITION BY meter_id ORDER BY timestamp) AS rn,
    total_power_import_kwh - LAG(total_power_import_kwh) OVER (PARTITION BY meter_id ORDER BY timestamp) AS di,
    total_power_export_kwh - LAG(total_power_export_kwh) OVER (PARTITION BY meter_id ORDER BY timestamp) AS de
  FROM meter_readings
)
SELECT meter_id, timestamp, rn,
  CAST(di AS DECIMAL(11,3)) AS import_kwh,
  CAST(de AS DECIMAL(11,3)) AS export_kwh
FROM d
