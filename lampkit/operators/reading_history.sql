-- Per device, the newest 1000 readings since 2025-05-30 (as_of 2025-05-31 minus 24 hours).
SELECT device_id, CAST(rk AS INTEGER) AS rank, id, "timestamp", ambient_light, active_lights_count,
       faulty_lights_count
FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, id DESC) AS rk
  FROM readings WHERE "timestamp" >= TIMESTAMP '2025-05-30 00:00:00'
) WHERE rk <= 1000
