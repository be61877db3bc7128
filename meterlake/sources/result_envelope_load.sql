-- Rows of usable day-reading responses, cast from their strings.
WITH u AS (
  SELECT envelope_id, meter_id, body FROM query_envelopes
  WHERE json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.query_execution_status') = 'Success'
    AND json_extract_string(body, '$.schema[0].columnName') = 'timestamp'
    AND json_type(body, '$.rows') = 'ARRAY'
),
r AS (SELECT envelope_id, meter_id, unnest(CAST(json_extract(body, '$.rows') AS JSON[])) AS row FROM u)
SELECT envelope_id, meter_id,
  TRY_STRPTIME(json_extract_string(row, '$.timestamp'), '%Y-%m-%d %H:%M:%S') AS timestamp,
  TRY_CAST(json_extract_string(row, '$.active_power_w') AS DECIMAL(10,3)) AS active_power_w,
  TRY_CAST(json_extract_string(row, '$.total_power_import_kwh') AS DECIMAL(10,3)) AS total_power_import_kwh,
  TRY_CAST(json_extract_string(row, '$.total_power_export_kwh') AS DECIMAL(10,3)) AS total_power_export_kwh
FROM r
