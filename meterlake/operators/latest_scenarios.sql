-- Rows of each meter's newest stored what-if run.
SELECT meter_id, date, battery_size_kwh, import_saved_kwh, export_avoided_kwh, grid_import_kwh, grid_export_kwh
FROM battery_snapshots b
WHERE date = (SELECT MAX(date) FROM battery_snapshots x WHERE x.meter_id = b.meter_id)
