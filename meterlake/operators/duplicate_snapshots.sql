-- Groups of snapshots delivered more than once with identical time and payload text.
SELECT MIN(seq) AS first_seq, MAX(seq) AS last_seq, captured_at,
  ANY_VALUE(CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
    THEN NULLIF(upper(trim(json_extract_string(payload, '$.unique_id'))), '') END) AS meter_id,
  COUNT(*) AS copies
FROM meter_snapshots
GROUP BY captured_at, payload
HAVING COUNT(*) >= 2
