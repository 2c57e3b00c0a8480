-- Per device, the newest 100 readings since 2025-05-30 23:00, numbered oldest first, nulls as 0.
WITH k AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, id DESC) AS rk,
         count(*) OVER (PARTITION BY device_id) AS n
  FROM readings WHERE "timestamp" >= TIMESTAMP '2025-05-30 23:00:00'
)
SELECT device_id, CAST(least(n, 100) - rk + 1 AS INTEGER) AS seq, id AS reading_id,
       strftime("timestamp", '%H:%M:%S') AS label, coalesce(ambient_light, 0.0) AS ambient_light,
       coalesce(active_lights_count, 0) AS active_lights, coalesce(faulty_lights_count, 0) AS faulty_lights
FROM k WHERE rk <= 100
