-- Mean, sample deviation, min and max over each reading and the nine before it in its device.
SELECT id AS reading_id,
       avg(CAST(ambient_light AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ambient_light_rolling_mean,
       stddev_samp(CAST(ambient_light AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ambient_light_rolling_std,
       min(CAST(ambient_light AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ambient_light_rolling_min,
       max(CAST(ambient_light AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ambient_light_rolling_max,
       avg(CAST(active_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS active_lights_count_rolling_mean,
       stddev_samp(CAST(active_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS active_lights_count_rolling_std,
       min(CAST(active_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS active_lights_count_rolling_min,
       max(CAST(active_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS active_lights_count_rolling_max,
       avg(CAST(faulty_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS faulty_lights_count_rolling_mean,
       stddev_samp(CAST(faulty_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS faulty_lights_count_rolling_std,
       min(CAST(faulty_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS faulty_lights_count_rolling_min,
       max(CAST(faulty_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS faulty_lights_count_rolling_max
FROM readings
