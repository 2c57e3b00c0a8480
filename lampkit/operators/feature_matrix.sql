-- The 67 model inputs per reading past each device's first six (order timestamp, id), in model
-- order, nulls as 0: raw values, lamp columns by id, calendar, ambient transforms, hours since the
-- device's first reading, rolling statistics over ten rows, changes, cross-lamp statistics and lags.
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS position, min("timestamp") OVER (PARTITION BY device_id) AS start_ts,
         avg(CAST(ambient_light AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ambient_light_rolling_mean,
         stddev_samp(CAST(ambient_light AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ambient_light_rolling_std,
         min(CAST(ambient_light AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ambient_light_rolling_min,
         max(CAST(ambient_light AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ambient_light_rolling_max,
         CAST(ambient_light AS DOUBLE) - lag(CAST(ambient_light AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS ambient_light_diff,
         CASE WHEN lag(CAST(ambient_light AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) = 0 THEN NULL ELSE CAST(ambient_light AS DOUBLE) / lag(CAST(ambient_light AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) - 1 END AS ambient_light_pct_change,
         lag(CAST(ambient_light AS DOUBLE), 1) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS ambient_light_lag_1,
         lag(CAST(ambient_light AS DOUBLE), 3) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS ambient_light_lag_3,
         lag(CAST(ambient_light AS DOUBLE), 6) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS ambient_light_lag_6,
         avg(CAST(active_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS active_lights_count_rolling_mean,
         stddev_samp(CAST(active_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS active_lights_count_rolling_std,
         min(CAST(active_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS active_lights_count_rolling_min,
         max(CAST(active_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS active_lights_count_rolling_max,
         CAST(active_lights_count AS DOUBLE) - lag(CAST(active_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS active_lights_count_diff,
         CASE WHEN lag(CAST(active_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) = 0 THEN NULL ELSE CAST(active_lights_count AS DOUBLE) / lag(CAST(active_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) - 1 END AS active_lights_count_pct_change,
         lag(CAST(active_lights_count AS DOUBLE), 1) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS active_lights_count_lag_1,
         lag(CAST(active_lights_count AS DOUBLE), 3) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS active_lights_count_lag_3,
         lag(CAST(active_lights_count AS DOUBLE), 6) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS active_lights_count_lag_6,
         avg(CAST(faulty_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS faulty_lights_count_rolling_mean,
         stddev_samp(CAST(faulty_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS faulty_lights_count_rolling_std,
         min(CAST(faulty_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS faulty_lights_count_rolling_min,
         max(CAST(faulty_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS faulty_lights_count_rolling_max,
         CAST(faulty_lights_count AS DOUBLE) - lag(CAST(faulty_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS faulty_lights_count_diff,
         CASE WHEN lag(CAST(faulty_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) = 0 THEN NULL ELSE CAST(faulty_lights_count AS DOUBLE) / lag(CAST(faulty_lights_count AS DOUBLE)) OVER (PARTITION BY device_id ORDER BY "timestamp", id) - 1 END AS faulty_lights_count_pct_change,
         lag(CAST(faulty_lights_count AS DOUBLE), 1) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS faulty_lights_count_lag_1,
         lag(CAST(faulty_lights_count AS DOUBLE), 3) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS faulty_lights_count_lag_3,
         lag(CAST(faulty_lights_count AS DOUBLE), 6) OVER (PARTITION BY device_id ORDER BY "timestamp", id) AS faulty_lights_count_lag_6
  FROM readings
), w AS (
  SELECT *, (list_filter(lights, lambda x: x.id = 1)[-1]).ldr_value AS light_1_ldr,
         (list_filter(lights, lambda x: x.id = 1)[-1]).ldr_raw AS light_1_ldr_raw,
         CASE WHEN (list_filter(lights, lambda x: x.id = 1)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 1)[-1]).ir_sensor THEN 1 ELSE 0 END AS light_1_ir,
         CASE WHEN (list_filter(lights, lambda x: x.id = 1)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 1)[-1]).light_state THEN 1 ELSE 0 END AS light_1_state,
         CASE WHEN (list_filter(lights, lambda x: x.id = 1)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 1)[-1]).fault_detected THEN 1 ELSE 0 END AS light_1_fault,
         (list_filter(lights, lambda x: x.id = 2)[-1]).ldr_value AS light_2_ldr,
         (list_filter(lights, lambda x: x.id = 2)[-1]).ldr_raw AS light_2_ldr_raw,
         CASE WHEN (list_filter(lights, lambda x: x.id = 2)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 2)[-1]).ir_sensor THEN 1 ELSE 0 END AS light_2_ir,
         CASE WHEN (list_filter(lights, lambda x: x.id = 2)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 2)[-1]).light_state THEN 1 ELSE 0 END AS light_2_state,
         CASE WHEN (list_filter(lights, lambda x: x.id = 2)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 2)[-1]).fault_detected THEN 1 ELSE 0 END AS light_2_fault,
         (list_filter(lights, lambda x: x.id = 3)[-1]).ldr_value AS light_3_ldr,
         (list_filter(lights, lambda x: x.id = 3)[-1]).ldr_raw AS light_3_ldr_raw,
         CASE WHEN (list_filter(lights, lambda x: x.id = 3)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 3)[-1]).ir_sensor THEN 1 ELSE 0 END AS light_3_ir,
         CASE WHEN (list_filter(lights, lambda x: x.id = 3)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 3)[-1]).light_state THEN 1 ELSE 0 END AS light_3_state,
         CASE WHEN (list_filter(lights, lambda x: x.id = 3)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 3)[-1]).fault_detected THEN 1 ELSE 0 END AS light_3_fault,
         (list_filter(lights, lambda x: x.id = 4)[-1]).ldr_value AS light_4_ldr,
         (list_filter(lights, lambda x: x.id = 4)[-1]).ldr_raw AS light_4_ldr_raw,
         CASE WHEN (list_filter(lights, lambda x: x.id = 4)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 4)[-1]).ir_sensor THEN 1 ELSE 0 END AS light_4_ir,
         CASE WHEN (list_filter(lights, lambda x: x.id = 4)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 4)[-1]).light_state THEN 1 ELSE 0 END AS light_4_state,
         CASE WHEN (list_filter(lights, lambda x: x.id = 4)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 4)[-1]).fault_detected THEN 1 ELSE 0 END AS light_4_fault
  FROM s WHERE position > 6
), l AS (
  SELECT *, CASE WHEN light_1_ldr IS NULL THEN 0 ELSE 1 END + CASE WHEN light_2_ldr IS NULL THEN 0 ELSE 1 END + CASE WHEN light_3_ldr IS NULL THEN 0 ELSE 1 END + CASE WHEN light_4_ldr IS NULL THEN 0 ELSE 1 END AS n, coalesce(light_1_ldr, 0.0) + coalesce(light_2_ldr, 0.0) + coalesce(light_3_ldr, 0.0) + coalesce(light_4_ldr, 0.0) AS tot, coalesce(light_1_fault, 0) + coalesce(light_2_fault, 0) + coalesce(light_3_fault, 0) + coalesce(light_4_fault, 0) AS tf, coalesce(light_1_state, 0) + coalesce(light_2_state, 0) + coalesce(light_3_state, 0) + coalesce(light_4_state, 0) AS ta FROM w
), m AS (
  SELECT *, CASE WHEN n > 0 THEN tot / n END AS mean_ldr FROM l
), v AS (
  SELECT *, coalesce((light_1_ldr - mean_ldr) * (light_1_ldr - mean_ldr), 0.0) + coalesce((light_2_ldr - mean_ldr) * (light_2_ldr - mean_ldr), 0.0) + coalesce((light_3_ldr - mean_ldr) * (light_3_ldr - mean_ldr), 0.0) + coalesce((light_4_ldr - mean_ldr) * (light_4_ldr - mean_ldr), 0.0) AS ss FROM m
)
SELECT id AS reading_id, device_id,
       [coalesce(CAST(ambient_light AS DOUBLE), 0.0),
        coalesce(CAST(ambient_light_raw AS DOUBLE), 0.0),
        coalesce(CAST(CASE WHEN is_dark THEN 1 WHEN NOT is_dark THEN 0 END AS DOUBLE), 0.0),
        coalesce(CAST(active_lights_count AS DOUBLE), 0.0),
        coalesce(CAST(faulty_lights_count AS DOUBLE), 0.0),
        coalesce(CAST(light_1_ldr AS DOUBLE), 0.0),
        coalesce(CAST(light_1_ldr_raw AS DOUBLE), 0.0),
        coalesce(CAST(light_1_ir AS DOUBLE), 0.0),
        coalesce(CAST(light_1_state AS DOUBLE), 0.0),
        coalesce(CAST(light_1_fault AS DOUBLE), 0.0),
        coalesce(CAST(light_2_ldr AS DOUBLE), 0.0),
        coalesce(CAST(light_2_ldr_raw AS DOUBLE), 0.0),
        coalesce(CAST(light_2_ir AS DOUBLE), 0.0),
        coalesce(CAST(light_2_state AS DOUBLE), 0.0),
        coalesce(CAST(light_2_fault AS DOUBLE), 0.0),
        coalesce(CAST(light_3_ldr AS DOUBLE), 0.0),
        coalesce(CAST(light_3_ldr_raw AS DOUBLE), 0.0),
        coalesce(CAST(light_3_ir AS DOUBLE), 0.0),
        coalesce(CAST(light_3_state AS DOUBLE), 0.0),
        coalesce(CAST(light_3_fault AS DOUBLE), 0.0),
        coalesce(CAST(light_4_ldr AS DOUBLE), 0.0),
        coalesce(CAST(light_4_ldr_raw AS DOUBLE), 0.0),
        coalesce(CAST(light_4_ir AS DOUBLE), 0.0),
        coalesce(CAST(light_4_state AS DOUBLE), 0.0),
        coalesce(CAST(light_4_fault AS DOUBLE), 0.0),
        coalesce(CAST(hour("timestamp") AS DOUBLE), 0.0),
        coalesce(CAST(isodow("timestamp") - 1 AS DOUBLE), 0.0),
        coalesce(CAST(CASE WHEN isodow("timestamp") - 1 >= 5 THEN 1 ELSE 0 END AS DOUBLE), 0.0),
        coalesce(CAST(CASE WHEN hour("timestamp") >= 20 OR hour("timestamp") <= 6 THEN 1 ELSE 0 END AS DOUBLE), 0.0),
        coalesce(CAST(ambient_light * ambient_light AS DOUBLE), 0.0),
        coalesce(CAST(CASE WHEN ambient_light > -1 THEN ln(1 + ambient_light) END AS DOUBLE), 0.0),
        coalesce(CAST(date_diff('microsecond', start_ts, "timestamp") / 3600000000.0 AS DOUBLE), 0.0),
        coalesce(CAST(ambient_light_rolling_mean AS DOUBLE), 0.0),
        coalesce(CAST(ambient_light_rolling_std AS DOUBLE), 0.0),
        coalesce(CAST(ambient_light_rolling_min AS DOUBLE), 0.0),
        coalesce(CAST(ambient_light_rolling_max AS DOUBLE), 0.0),
        coalesce(CAST(ambient_light_diff AS DOUBLE), 0.0),
        coalesce(CAST(ambient_light_pct_change AS DOUBLE), 0.0),
        coalesce(CAST(active_lights_count_rolling_mean AS DOUBLE), 0.0),
        coalesce(CAST(active_lights_count_rolling_std AS DOUBLE), 0.0),
        coalesce(CAST(active_lights_count_rolling_min AS DOUBLE), 0.0),
        coalesce(CAST(active_lights_count_rolling_max AS DOUBLE), 0.0),
        coalesce(CAST(active_lights_count_diff AS DOUBLE), 0.0),
        coalesce(CAST(active_lights_count_pct_change AS DOUBLE), 0.0),
        coalesce(CAST(faulty_lights_count_rolling_mean AS DOUBLE), 0.0),
        coalesce(CAST(faulty_lights_count_rolling_std AS DOUBLE), 0.0),
        coalesce(CAST(faulty_lights_count_rolling_min AS DOUBLE), 0.0),
        coalesce(CAST(faulty_lights_count_rolling_max AS DOUBLE), 0.0),
        coalesce(CAST(faulty_lights_count_diff AS DOUBLE), 0.0),
        coalesce(CAST(faulty_lights_count_pct_change AS DOUBLE), 0.0),
        coalesce(CAST(CASE WHEN n > 0 THEN tot / n END AS DOUBLE), 0.0),
        coalesce(CAST(CASE WHEN n > 1 THEN sqrt(ss / (n - 1)) END AS DOUBLE), 0.0),
        coalesce(CAST(least(light_1_ldr, light_2_ldr, light_3_ldr, light_4_ldr) AS DOUBLE), 0.0),
        coalesce(CAST(greatest(light_1_ldr, light_2_ldr, light_3_ldr, light_4_ldr) AS DOUBLE), 0.0),
        coalesce(CAST(tf AS DOUBLE), 0.0),
        coalesce(CAST(tf / 4.0 AS DOUBLE), 0.0),
        coalesce(CAST(ta AS DOUBLE), 0.0),
        coalesce(CAST(ta / 4.0 AS DOUBLE), 0.0),
        coalesce(CAST(ambient_light_lag_1 AS DOUBLE), 0.0),
        coalesce(CAST(ambient_light_lag_3 AS DOUBLE), 0.0),
        coalesce(CAST(ambient_light_lag_6 AS DOUBLE), 0.0),
        coalesce(CAST(active_lights_count_lag_1 AS DOUBLE), 0.0),
        coalesce(CAST(active_lights_count_lag_3 AS DOUBLE), 0.0),
        coalesce(CAST(active_lights_count_lag_6 AS DOUBLE), 0.0),
        coalesce(CAST(faulty_lights_count_lag_1 AS DOUBLE), 0.0),
        coalesce(CAST(faulty_lights_count_lag_3 AS DOUBLE), 0.0),
        coalesce(CAST(faulty_lights_count_lag_6 AS DOUBLE), 0.0)] AS features
FROM v
