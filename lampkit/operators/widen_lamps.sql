-- Lamp columns by lamp id 1..4: the last entry with that id; flags 1/0, null when absent.
SELECT id AS reading_id,
  (list_filter(lights, lambda x: x.id = 1)[-1]).ldr_value AS light_1_ldr, (list_filter(lights, lambda x: x.id = 1)[-1]).ldr_raw AS light_1_ldr_raw,
  CAST(CASE WHEN (list_filter(lights, lambda x: x.id = 1)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 1)[-1]).ir_sensor THEN 1 ELSE 0 END AS INTEGER) AS light_1_ir,
  CAST(CASE WHEN (list_filter(lights, lambda x: x.id = 1)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 1)[-1]).light_state THEN 1 ELSE 0 END AS INTEGER) AS light_1_state,
  CAST(CASE WHEN (list_filter(lights, lambda x: x.id = 1)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 1)[-1]).fault_detected THEN 1 ELSE 0 END AS INTEGER) AS light_1_fault,
  (list_filter(lights, lambda x: x.id = 2)[-1]).ldr_value AS light_2_ldr, (list_filter(lights, lambda x: x.id = 2)[-1]).ldr_raw AS light_2_ldr_raw,
  CAST(CASE WHEN (list_filter(lights, lambda x: x.id = 2)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 2)[-1]).ir_sensor THEN 1 ELSE 0 END AS INTEGER) AS light_2_ir,
  CAST(CASE WHEN (list_filter(lights, lambda x: x.id = 2)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 2)[-1]).light_state THEN 1 ELSE 0 END AS INTEGER) AS light_2_state,
  CAST(CASE WHEN (list_filter(lights, lambda x: x.id = 2)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 2)[-1]).fault_detected THEN 1 ELSE 0 END AS INTEGER) AS light_2_fault,
  (list_filter(lights, lambda x: x.id = 3)[-1]).ldr_value AS light_3_ldr, (list_filter(lights, lambda x: x.id = 3)[-1]).ldr_raw AS light_3_ldr_raw,
  CAST(CASE WHEN (list_filter(lights, lambda x: x.id = 3)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 3)[-1]).ir_sensor THEN 1 ELSE 0 END AS INTEGER) AS light_3_ir,
  CAST(CASE WHEN (list_filter(lights, lambda x: x.id = 3)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 3)[-1]).light_state THEN 1 ELSE 0 END AS INTEGER) AS light_3_state,
  CAST(CASE WHEN (list_filter(lights, lambda x: x.id = 3)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 3)[-1]).fault_detected THEN 1 ELSE 0 END AS INTEGER) AS light_3_fault,
  (list_filter(lights, lambda x: x.id = 4)[-1]).ldr_value AS light_4_ldr, (list_filter(lights, lambda x: x.id = 4)[-1]).ldr_raw AS light_4_ldr_raw,
  CAST(CASE WHEN (list_filter(lights, lambda x: x.id = 4)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 4)[-1]).ir_sensor THEN 1 ELSE 0 END AS INTEGER) AS light_4_ir,
  CAST(CASE WHEN (list_filter(lights, lambda x: x.id = 4)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 4)[-1]).light_state THEN 1 ELSE 0 END AS INTEGER) AS light_4_state,
  CAST(CASE WHEN (list_filter(lights, lambda x: x.id = 4)[-1]) IS NULL THEN NULL WHEN (list_filter(lights, lambda x: x.id = 4)[-1]).fault_detected THEN 1 ELSE 0 END AS INTEGER) AS light_4_fault
FROM readings
