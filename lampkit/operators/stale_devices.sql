-- Registered devices with no reading up to 2025-05-31 00:00 or none in the two hours before it.
WITH s AS (
  SELECT device_id, max("timestamp") AS last_seen FROM readings
  WHERE "timestamp" <= TIMESTAMP '2025-05-31 00:00:00' GROUP BY device_id
)
SELECT d.id AS device_id, d.status, s.last_seen,
       date_diff('microsecond', s.last_seen, TIMESTAMP '2025-05-31 00:00:00') / 3600000000.0 AS hours_silent
FROM devices d LEFT JOIN s ON s.device_id = d.id
WHERE s.last_seen IS NULL OR s.last_seen < TIMESTAMP '2025-05-30 22:00:00'
