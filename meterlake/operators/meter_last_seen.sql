-- Stored history span and size per meter.
SELECT meter_id, MIN(timestamp) AS first_timestamp, MAX(timestamp) AS last_timestamp, COUNT(*) AS readings,
  COUNT(*) FILTER (WHERE total_power_import_kwh IS NULL OR total_power_export_kwh IS NULL) AS null_counter_readings,
  COUNT(DISTINCT reading_date) AS reading_days
FROM meter_readings
GROUP BY meter_id
