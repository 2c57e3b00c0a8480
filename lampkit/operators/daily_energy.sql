-- Per device and calendar day over all readings: rows, kWh (intervals since the device's previous
-- reading, 0.1 h for its first) and cost at 0.12 per kWh.
WITH iv AS (
  SELECT device_id, "timestamp" AS ts, active_lights_count AS a,
         coalesce(date_diff('microsecond', lag("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp", id),
                            "timestamp"), 360000000) AS micros
  FROM readings
), d AS (
  SELECT device_id, CAST(ts AS DATE) AS date, count(*) AS readings,
         CAST(sum(CASE WHEN a > 0 THEN CAST(a AS BIGINT) * micros ELSE 0 END) AS DOUBLE)
           * 50.0 / 1000.0 / 3600000000.0 AS energy_kwh
  FROM iv GROUP BY device_id, CAST(ts AS DATE)
)
SELECT device_id, date, readings, energy_kwh, energy_kwh * 0.12 AS cost FROM d
