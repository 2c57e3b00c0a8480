-- Savings per device with traffic and energy since 2025-05-24: 10 % of the rounded daily cost,
-- plus 20 % when it has a low-traffic hour.
WITH l AS (
  SELECT device_id, "timestamp" AS ts, unnest(lights) AS lamp
  FROM readings WHERE "timestamp" >= TIMESTAMP '2025-05-24 00:00:00'
), h AS (
  SELECT device_id, hour(ts) AS hour, sum(CASE WHEN lamp.ir_sensor THEN 1 ELSE 0 END) AS det, count(*) AS n
  FROM l GROUP BY device_id, hour(ts)
), s AS (
  SELECT device_id, sum(det) / sum(n) AS act FROM h GROUP BY device_id
), low AS (
  SELECT DISTINCT device_id FROM h JOIN s USING (device_id) WHERE det < act * 0.5
), w AS (
  SELECT device_id, id, "timestamp" AS ts, active_lights_count AS a
  FROM readings WHERE "timestamp" >= TIMESTAMP '2025-05-24 00:00:00'
), iv AS (
  SELECT device_id, a, coalesce(date_diff('microsecond', lag(ts) OVER (PARTITION BY device_id ORDER BY ts, id), ts),
                                360000000) AS micros
  FROM w
), e AS (
  SELECT device_id, CAST(sum(CASE WHEN a > 0 THEN CAST(a AS BIGINT) * micros ELSE 0 END) AS DOUBLE)
                    * 50.0 / 1000.0 / 3600000000.0 AS e
  FROM iv GROUP BY device_id
), c AS (
  SELECT s.device_id, floor(e.e * 0.12 / 7.0 * 100 + 0.5) / 100 AS cdc,
         low.device_id IS NOT NULL AS dim
  FROM s JOIN e USING (device_id) LEFT JOIN low USING (device_id)
), v AS (
  SELECT device_id, cdc, CASE WHEN dim THEN cdc * 0.1 + cdc * 0.2 ELSE cdc * 0.1 END AS sv FROM c
)
SELECT device_id, cdc AS current_daily_cost, floor(sv * 100 + 0.5) / 100 AS estimated_daily_savings,
       floor(sv * 30.0 * 100 + 0.5) / 100 AS estimated_monthly_savings
FROM v
