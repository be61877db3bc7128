-- Readings of the Brussels calendar day of the newest reading, in time order.
WITH d AS (
  SELECT CAST(CAST(timezone('Europe/Brussels', timezone('UTC', MAX(timestamp))) AS DATE) AS TIMESTAMP) AS day
  FROM meter_readings
),
b AS (
  SELECT timezone('UTC', timezone('Europe/Brussels', day)) AS lo,
         timezone('UTC', timezone('Europe/Brussels', day + INTERVAL 1 DAY)) AS hi
  FROM d
)
SELECT meter_id, timestamp, active_power_w, total_power_import_kwh, total_power_export_kwh
FROM meter_readings, b
WHERE timestamp >= lo AND timestamp < hi
ORDER BY meter_id, timestamp
