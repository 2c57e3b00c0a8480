-- Each device's reading with the greatest (timestamp, id).
SELECT device_id, id AS reading_id, "timestamp", ambient_light, gps_latitude, gps_longitude, gps_valid, is_dark,
       active_lights_count, faulty_lights_count, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, id DESC) AS rk FROM readings)
WHERE rk = 1
