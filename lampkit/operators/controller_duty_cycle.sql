-- Overlap of every stretch between two readings with each day that has a reading of the controller.
WITH spans AS (
  SELECT device_id, "timestamp" AS until, active_lights_count > 0 AS lit, is_dark,
         coalesce(lag("timestamp") OVER (PARTITION BY device_id ORDER BY "timestamp", id), "timestamp") AS since
  FROM readings
), days AS (
  SELECT DISTINCT device_id, CAST("timestamp" AS DATE) AS date FROM readings
), parts AS (
  SELECT d.device_id, d.date, lit, is_dark,
         date_diff('microsecond', greatest(since, CAST(d.date AS TIMESTAMP)), least(until, CAST(d.date + 1 AS TIMESTAMP))) / 3600000000.0 AS hours
  FROM days d JOIN spans s ON s.device_id = d.device_id AND CAST(since AS DATE) <= d.date AND CAST(until AS DATE) >= d.date
)
SELECT device_id, date, coalesce(sum(hours) FILTER (lit), 0) AS lit_hours, coalesce(sum(hours) FILTER (is_dark), 0) AS dark_hours,
       coalesce(sum(hours) FILTER (lit AND NOT is_dark), 0) AS daylight_lit_hours
FROM parts GROUP BY device_id, date
