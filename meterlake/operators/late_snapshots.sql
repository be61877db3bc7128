-- Snapshots that arrived after a newer snapshot of the same meter had already arrived.
WITH s AS (
  SELECT seq, captured_at,
    CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT'
      THEN NULLIF(upper(trim(json_extract_string(payload, '$.unique_id'))), '') END AS meter_id
  FROM meter_snapshots
),
w AS (
  SELECT *, MAX(captured_at) OVER (PARTITION BY meter_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM s WHERE meter_id IS NOT NULL
)
SELECT seq, meter_id, captured_at, newest_before,
  CAST(FLOOR((epoch_us(newest_before) - epoch_us(captured_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM w WHERE newest_before > captured_at
