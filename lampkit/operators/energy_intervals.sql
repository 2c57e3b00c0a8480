-- Lit reading intervals since 2025-05-24 (as_of 2025-05-31, 7 days) with energy and cost.
WITH w AS (
  SELECT device_id, id, "timestamp" AS ts, active_lights_count AS a
  FROM readings WHERE "timestamp" >= TIMESTAMP '2025-05-24 00:00:00'
), iv AS (
  SELECT *, coalesce(date_diff('microsecond', lag(ts) OVER (PARTITION BY device_id ORDER BY ts, id), ts),
                     360000000) AS micros
  FROM w
)
SELECT device_id, id AS reading_id, ts AS "timestamp", a AS active_lights_count,
       micros / 3600000000.0 AS hours,
       a * 50.0 AS estimated_power_watts,
       a * 50.0 / 1000.0 * (micros / 3600000000.0) AS energy_kwh,
       a * 50.0 / 1000.0 * (micros / 3600000000.0) * 0.12 AS cost
FROM iv WHERE a > 0
