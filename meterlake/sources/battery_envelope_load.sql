-- Rows of usable battery-panel responses as typed what-if rows.
WITH u AS (
  SELECT envelope_id, meter_id, body FROM query_envelopes
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.query_execution_status') = 'Success'
    AND json_extract_string(body, '$.schema[0].columnName') = 'date'
    AND json_type(body, '$.rows') = 'ARRAY'
),
r AS (SELECT envelope_id, meter_id, unnest(CAST(json_extract(body, '$.rows') AS JSON[])) AS row FROM u)
SELECT envelope_id, meter_id,
  TRY_CAST(substr(json_extract_string(row, '$.date'), 1, 10) AS DATE) AS date,
  TRY_CAST(json_extract_string(row, '$.battery_size_kwh') AS DECIMAL(5,1)) AS battery_size_kwh,
  TRY_CAST(json_extract_string(row, '$.import_saved_kwh') AS DECIMAL(10,3)) AS import_saved_kwh,
  TRY_CAST(json_extract_string(row, '$.export_avoided_kwh') AS DECIMAL(10,3)) AS export_avoided_kwh,
  TRY_CAST(json_extract_string(row, '$.grid_import_kwh') AS DECIMAL(10,3)) AS grid_import_kwh,
  TRY_CAST(json_extract_string(row, '$.grid_export_kwh') AS DECIMAL(10,3)) AS grid_export_kwh
FROM r
