-- One row per lamp entry with its 1-based position, hour, weekday (Monday 0) and motion flag.
WITH l AS (
  SELECT id, device_id, "timestamp", unnest(range(1, len(lights) + 1)) AS position, unnest(lights) AS lamp
  FROM readings
)
SELECT id AS reading_id, CAST(position AS INTEGER) AS position, device_id, "timestamp",
       CAST(hour("timestamp") AS INTEGER) AS hour, CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
       lamp.id AS light_id, CAST(CASE WHEN lamp.ir_sensor THEN 1 ELSE 0 END AS INTEGER) AS ir_detected
FROM l
