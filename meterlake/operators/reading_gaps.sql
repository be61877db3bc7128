-- Consecutive readings of a meter more than 900 seconds apart.
WITH p AS (
  SELECT meter_id, LAG(timestamp) OVER (PARTITION BY meter_id ORDER BY timestamp) AS gap_start, timestamp AS gap_end
  FROM meter_readings
)
SELECT meter_id, gap_start, gap_end, CAST(FLOOR((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS gap_seconds
FROM p
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 900 * 1000000
