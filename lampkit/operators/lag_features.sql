-- Values from 1, 3 and 6 readings earlier in the same device.
SELECT id AS reading_id,
       lag(ambient_light, 1) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS ambient_light_lag_1,
       lag(ambient_light, 3) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS ambient_light_lag_3,
       lag(ambient_light, 6) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS ambient_light_lag_6,
       lag(active_lights_count, 1) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS active_lights_count_lag_1,
       lag(active_lights_count, 3) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS active_lights_count_lag_3,
       lag(active_lights_count, 6) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS active_lights_count_lag_6,
       lag(faulty_lights_count, 1) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS faulty_lights_count_lag_1,
       lag(faulty_lights_count, 3) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS faulty_lights_count_lag_3,
       lag(faulty_lights_count, 6) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS faulty_lights_count_lag_6
FROM readings
