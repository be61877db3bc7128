-- Each meter's last power value of the Brussels date of the newest reading (fixed +01:00 bounds).
WITH n AS (SELECT MAX(timestamp) AS now FROM meter_readings),
t AS (SELECT now, CAST(CAST(timezone('Europe/Brussels', timezone('UTC', now)) AS DATE) AS TIMESTAMP) AS today FROM n),
r AS (
  SELECT m.meter_id, m.timestamp, m.active_power_w,
    ROW_NUMBER() OVER (PARTITION BY m.meter_id ORDER BY m.timestamp DESC) AS k
  FROM meter_readings m, t
  WHERE m.timestamp >= t.today - INTERVAL 1 HOUR AND m.timestamp < t.today + INTERVAL 23 HOUR AND m.timestamp <= t.now
)
SELECT meter_id, timestamp, active_power_w FROM r WHERE k = 1
