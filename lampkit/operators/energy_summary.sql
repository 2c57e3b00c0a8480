-- Per device over readings since 2025-05-24 (as_of 2025-05-31, 7 days): total and daily energy
-- and cost, rounded half up to two places. Intervals are integer lamp-microseconds.
WITH w AS (
  SELECT device_id, id, "timestamp" AS ts, active_lights_count AS a
  FROM readings
  WHERE "timestamp" >= TIMESTAMP '2025-05-24 00:00:00'
), iv AS (
  SELECT device_id, a,
         coalesce(date_diff('microsecond', lag(ts) OVER (PARTITION BY device_id ORDER BY ts, id), ts),
                  360000000) AS micros
  FROM w
), e AS (
  SELECT device_id,
         CAST(sum(CASE WHEN a > 0 THEN CAST(a AS BIGINT) * micros ELSE 0 END) AS DOUBLE)
           * 50.0 / 1000.0 / 3600000000.0 AS e
  FROM iv GROUP BY device_id
)
SELECT device_id,
       floor(e * 100 + 0.5) / 100 AS total_energy_kwh,
       floor(e * 0.12 * 100 + 0.5) / 100 AS total_cost,
       floor(e / 7.0 * 100 + 0.5) / 100 AS average_daily_energy,
       floor(e * 0.12 / 7.0 * 100 + 0.5) / 100 AS average_daily_cost,
       floor(e * 0.12 / 7.0 * 30.0 * 100 + 0.5) / 100 AS estimated_monthly_cost
FROM e
