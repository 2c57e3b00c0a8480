-- Change and relative change from the previous reading of the device (null after a 0).
SELECT id AS reading_id,
       CAST(ambient_light AS DOUBLE) - lag(CAST(ambient_light AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS ambient_light_diff,
       CASE WHEN lag(CAST(ambient_light AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) = 0 THEN NULL ELSE CAST(ambient_light AS DOUBLE) / lag(CAST(ambient_light AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) - 1 END AS ambient_light_pct_change,
       CAST(active_lights_count AS DOUBLE) - lag(CAST(active_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS active_lights_count_diff,
       CASE WHEN lag(CAST(active_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) = 0 THEN NULL ELSE CAST(active_lights_count AS DOUBLE) / lag(CAST(active_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) - 1 END AS active_lights_count_pct_change,
       CAST(faulty_lights_count AS DOUBLE) - lag(CAST(faulty_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS faulty_lights_count_diff,
       CASE WHEN lag(CAST(faulty_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) = 0 THEN NULL ELSE CAST(faulty_lights_count AS DOUBLE) / lag(CAST(faulty_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) - 1 END AS faulty_lights_count_pct_change
FROM readings
