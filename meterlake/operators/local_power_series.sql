-- The power curve of the newest local day (fixed bounds) with Brussels wall-clock labels.
WITH d AS (SELECT CAST(CAST(MAX(timestamp) + INTERVAL 1 HOUR AS DATE) AS TIMESTAMP) AS day FROM meter_readings)
SELECT meter_id, timestamp, timezone('Europe/Brussels', timezone('UTC', timestamp)) AS local_time, active_power_w
FROM meter_readings, d
WHERE timestamp >= day - INTERVAL 1 HOUR AND timestamp < day + INTERVAL 23 HOUR
ORDER BY meter_id, timestamp
