-- Hours whose detection count is below half the device's detections-per-lamp-row rate.
WITH l AS (
  SELECT device_id, "timestamp" AS ts, unnest(lights) AS lamp
  FROM readings WHERE "timestamp" >= TIMESTAMP '2025-05-24 00:00:00'
), h AS (
  SELECT device_id, hour(ts) AS hour, sum(CASE WHEN lamp.ir_sensor THEN 1 ELSE 0 END) AS det, count(*) AS n
  FROM l GROUP BY device_id, hour(ts)
), s AS (
  SELECT device_id, sum(det) / sum(n) AS act FROM h GROUP BY device_id
)
SELECT device_id, CAST(hour AS INTEGER) AS hour, CAST(det AS BIGINT) AS detections
FROM h JOIN s USING (device_id) WHERE det < act * 0.5
