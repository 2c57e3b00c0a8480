-- Detections per device and hour of day over lamp entries of readings since 2025-05-24.
WITH l AS (
  SELECT device_id, "timestamp" AS ts, unnest(lights) AS lamp
  FROM readings WHERE "timestamp" >= TIMESTAMP '2025-05-24 00:00:00'
)
SELECT device_id, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(sum(CASE WHEN lamp.ir_sensor THEN 1 ELSE 0 END) AS BIGINT) AS detections
FROM l GROUP BY device_id, hour(ts)
