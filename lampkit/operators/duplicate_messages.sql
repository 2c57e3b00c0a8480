-- Groups of readings equal on everything but id and created_at.
SELECT min(id) AS first_id, device_id, "timestamp", count(*) AS copies, max(id) AS last_id
FROM readings
GROUP BY device_id, "timestamp", ambient_light, ambient_light_raw, gps_latitude, gps_longitude, gps_valid,
         lights, is_dark, active_lights_count, faulty_lights_count
HAVING count(*) >= 2
