-- kWh per device and hour of day of the closing reading, since 2025-05-24, rounded half up.
WITH w AS (
  SELECT device_id, id, "timestamp" AS ts, active_lights_count AS a
  FROM readings WHERE "timestamp" >= TIMESTAMP '2025-05-24 00:00:00'
), iv AS (
  SELECT *, coalesce(date_diff('microsecond', lag(ts) OVER (PARTITION BY device_id ORDER BY ts, id), ts),
                     360000000) AS micros
  FROM w
)
SELECT device_id, CAST(hour(ts) AS INTEGER) AS hour,
       floor(CAST(sum(CAST(a AS BIGINT) * micros) AS DOUBLE) * 50.0 / 1000.0 / 3600000000.0 * 100 + 0.5) / 100 AS energy_kwh
FROM iv WHERE a > 0
GROUP BY device_id, hour(ts)
