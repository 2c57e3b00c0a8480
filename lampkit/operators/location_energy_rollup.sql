-- Seven-day energy and cost (as_of 2025-05-31) per normalised registered location.
WITH w AS (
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
), loc AS (
  SELECT id AS device_id, nullif(lower(trim(location_name)), '') AS location FROM devices
)
SELECT location, count(*) AS devices, floor(sum(e) * 100 + 0.5) / 100 AS total_energy_kwh,
       floor(sum(e) * 0.12 * 100 + 0.5) / 100 AS total_cost
FROM e LEFT JOIN loc USING (device_id)
GROUP BY location
