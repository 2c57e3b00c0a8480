-- Hour, weekday (Monday 0), weekend and night flags of each reading's timestamp.
SELECT id AS reading_id, CAST(hour("timestamp") AS INTEGER) AS hour,
       CAST(isodow("timestamp") - 1 AS INTEGER) AS day_of_week,
       CAST(CASE WHEN isodow("timestamp") - 1 >= 5 THEN 1 ELSE 0 END AS INTEGER) AS is_weekend,
       CAST(CASE WHEN hour("timestamp") >= 20 OR hour("timestamp") <= 6 THEN 1 ELSE 0 END AS INTEGER) AS is_night
FROM readings
