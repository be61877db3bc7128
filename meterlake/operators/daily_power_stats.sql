-- Peak, minimum and plain mean power per meter and local day (fixed +01:00 days).
SELECT meter_id, CAST(timestamp + INTERVAL 1 HOUR AS DATE) AS local_date,
  MAX(active_power_w) AS peak_power_w,
  MIN(active_power_w) AS min_power_w,
  CAST(AVG(active_power_w) AS DOUBLE) AS mean_power_w,
  COUNT(*) AS readings,
  COUNT(active_power_w) AS power_readings
FROM meter_readings
GROUP BY ALL
