-- Suggestions per device with traffic and energy since 2025-05-24: dimming in low-traffic hours
-- (if any), then adaptive timing around the peak hour.
WITH l AS (
  SELECT device_id, "timestamp" AS ts, unnest(lights) AS lamp
  FROM readings WHERE "timestamp" >= TIMESTAMP '2025-05-24 00:00:00'
), h AS (
  SELECT device_id, hour(ts) AS hour, sum(CASE WHEN lamp.ir_sensor THEN 1 ELSE 0 END) AS det, count(*) AS n
  FROM l GROUP BY device_id, hour(ts)
), s AS (
  SELECT device_id, sum(det) / sum(n) AS act,
         arg_min(hour, (-det) * 100 + hour) AS peak
  FROM h GROUP BY device_id
), low AS (
  SELECT device_id, list(hour ORDER BY hour) AS hours FROM h JOIN s USING (device_id)
  WHERE det < act * 0.5 GROUP BY device_id
), e AS (
  SELECT DISTINCT device_id FROM readings WHERE "timestamp" >= TIMESTAMP '2025-05-24 00:00:00'
), d AS (
  SELECT s.device_id, s.peak, low.hours FROM s JOIN e USING (device_id) LEFT JOIN low USING (device_id)
)
SELECT device_id, CAST(1 AS INTEGER) AS seq, 'dimming' AS type,
       'Reduce brightness during low-traffic hours: [' || array_to_string(hours, ', ') || ']' AS description,
       CAST(20 AS INTEGER) AS potential_savings_percent
FROM d WHERE hours IS NOT NULL
UNION ALL
SELECT device_id, CAST(CASE WHEN hours IS NULL THEN 1 ELSE 2 END AS INTEGER) AS seq, 'adaptive_timing' AS type,
       'Optimize activation timing based on peak hour (' || CAST(peak AS VARCHAR) || ':00)' AS description,
       CAST(10 AS INTEGER) AS potential_savings_percent
FROM d
