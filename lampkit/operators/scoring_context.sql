-- Per device, the newest 10 readings since 2025-05-30 23:00, numbered oldest first.
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, id DESC) AS rk,
         count(*) OVER (PARTITION BY device_id) AS n
  FROM readings WHERE "timestamp" >= TIMESTAMP '2025-05-30 23:00:00'
)
SELECT id AS reading_id, device_id, CAST(least(n, 10) - rk + 1 AS INTEGER) AS seq, "timestamp", ambient_light,
       active_lights_count, faulty_lights_count
FROM k WHERE rk <= 10
