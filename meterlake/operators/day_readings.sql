-- Readings of the local day (fixed +01:00 bounds) of the newest reading, in time order.
WITH d AS (SELECT CAST(CAST(MAX(timestamp) + INTERVAL 1 HOUR AS DATE) AS TIMESTAMP) AS day FROM meter_readings)
SELECT meter_id, timestamp, active_power_w, total_power_import_kwh, total_power_export_kwh
FROM meter_readings, d
WHERE timestamp >= day - INTERVAL 1 HOUR AND timestamp < day + INTERVAL 23 HOUR
ORDER BY meter_id, timestamp
