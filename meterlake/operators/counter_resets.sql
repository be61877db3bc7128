-- Readings whose cumulative counter is below the previous reading's.
WITH p AS (
  SELECT meter_id, timestamp, total_power_import_kwh AS i, total_power_export_kwh AS e,
    LAG(timestamp) OVER w AS prev_timestamp, LAG(total_power_import_kwh) OVER w AS pi, LAG(total_power_export_kwh) OVER w AS pe
  FROM meter_readings WINDOW w AS (PARTITION BY meter_id ORDER BY timestamp)
)
SELECT meter_id, timestamp, 'import' AS counter, prev_timestamp, CAST(pi - i AS DECIMAL(11,3)) AS drop_kwh FROM p WHERE i < pi
UNION ALL
SELECT meter_id, timestamp, 'export', prev_timestamp, CAST(pe - e AS DECIMAL(11,3)) FROM p WHERE e < pe
