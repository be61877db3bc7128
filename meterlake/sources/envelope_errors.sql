-- Saved responses that are not JSON objects or whose status is not exactly Success.
SELECT envelope_id, meter_id, fetched_at,
  CASE WHEN ok THEN 'status' ELSE 'bad_json' END AS problem,
  CASE WHEN ok THEN json_extract_string(body, '$.query_execution_status') END AS status,
  CASE WHEN ok THEN json_extract_string(body, '$.query_execution_message') END AS message
FROM (SELECT *, coalesce(json_valid(body) AND json_type(body) = 'OBJECT', false) AS ok FROM query_envelopes)
WHERE NOT ok OR coalesce(json_extract_string(body, '$.query_execution_status'), '') <> 'Success'
