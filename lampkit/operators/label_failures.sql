-- 1 when the device reports a faulty lamp exactly 3 or 6 readings later.
SELECT id AS reading_id,
       CAST(CASE WHEN coalesce(lead(faulty_lights_count, 3) OVER w > 0, false)
                   OR coalesce(lead(faulty_lights_count, 6) OVER w > 0, false) THEN 1 ELSE 0 END AS INTEGER) AS target_failure
FROM readings
WINDOW w AS (PARTITION BY device_id ORDER BY "timestamp", id)
