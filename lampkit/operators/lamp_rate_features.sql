-- Faulty and lit lamps among lamp ids 1..4 (last entry wins) and their rates over four lamps.
WITH t AS (
  SELECT id, coalesce(CASE WHEN (list_filter(lights, lambda x: x.id = 1)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 1)[-1]).fault_detected THEN 1 ELSE 0 END, 0) + coalesce(CASE WHEN (list_filter(lights, lambda x: x.id = 2)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 2)[-1]).fault_detected THEN 1 ELSE 0 END, 0) + coalesce(CASE WHEN (list_filter(lights, lambda x: x.id = 3)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 3)[-1]).fault_detected THEN 1 ELSE 0 END, 0) + coalesce(CASE WHEN (list_filter(lights, lambda x: x.id = 4)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 4)[-1]).fault_detected THEN 1 ELSE 0 END, 0) AS tf,
         coalesce(CASE WHEN (list_filter(lights, lambda x: x.id = 1)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 1)[-1]).light_state THEN 1 ELSE 0 END, 0) + coalesce(CASE WHEN (list_filter(lights, lambda x: x.id = 2)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 2)[-1]).light_state THEN 1 ELSE 0 END, 0) + coalesce(CASE WHEN (list_filter(lights, lambda x: x.id = 3)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 3)[-1]).light_state THEN 1 ELSE 0 END, 0) + coalesce(CASE WHEN (list_filter(lights, lambda x: x.id = 4)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 4)[-1]).light_state THEN 1 ELSE 0 END, 0) AS ta
  FROM readings
)
SELECT id AS reading_id, CAST(tf AS INTEGER) AS total_faults, tf / 4.0 AS fault_rate, CAST(ta AS INTEGER) AS total_active,
       ta / 4.0 AS active_rate
FROM t
