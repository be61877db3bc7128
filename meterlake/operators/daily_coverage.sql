-- Readings per meter and local day (fixed +01:00 days) and how many are incomplete.
SELECT meter_id, CAST(timestamp + INTERVAL 1 HOUR AS DATE) AS local_date,
  COUNT(*) AS readings, MIN(timestamp) AS first_timestamp, MAX(timestamp) AS last_timestamp,
  COUNT(*) FILTER (WHERE active_power_w IS NULL) AS null_power,
  COUNT(*) FILTER (WHERE total_power_import_kwh IS NULL OR total_power_export_kwh IS NULL) AS null_counters
FROM meter_readings
GROUP BY ALL
