-- Peak hour (earliest on a tie), total detections and detections per lamp row since 2025-05-24.
WITH l AS (
  SELECT device_id, "timestamp" AS ts, unnest(lights) AS lamp
  FROM readings WHERE "timestamp" >= TIMESTAMP '2025-05-24 00:00:00'
), h AS (
  SELECT device_id, hour(ts) AS hour, sum(CASE WHEN lamp.ir_sensor THEN 1 ELSE 0 END) AS det, count(*) AS n
  FROM l GROUP BY device_id, hour(ts)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY det DESC, hour ASC) AS rk FROM h
)
SELECT device_id, CAST(max(CASE WHEN rk = 1 THEN hour END) AS INTEGER) AS peak_hour,
       CAST(sum(det) AS BIGINT) AS total_detections, sum(det) / sum(n) AS average_activity
FROM ranked GROUP BY device_id
