-- Growth of the stored cumulative figures since the previous run of the same meter and size.
WITH w AS (
  SELECT meter_id, battery_size_kwh, date,
    LAG(date) OVER p AS prev_date,
    import_saved_kwh - LAG(import_saved_kwh) OVER p AS a,
    export_avoided_kwh - LAG(export_avoided_kwh) OVER p AS b,
    total_import_kwh - LAG(total_import_kwh) OVER p AS c,
    total_export_kwh - LAG(total_export_kwh) OVER p AS d
  FROM battery_snapshots WINDOW p AS (PARTITION BY meter_id, battery_size_kwh ORDER BY date)
)
SELECT meter_id, battery_size_kwh, date, prev_date,
  CAST(a AS DECIMAL(11,3)) AS import_saved_delta, CAST(b AS DECIMAL(11,3)) AS export_avoided_delta,
  CAST(c AS DECIMAL(11,3)) AS total_import_delta, CAST(d AS DECIMAL(11,3)) AS total_export_delta
FROM w WHERE prev_date IS NOT NULL
