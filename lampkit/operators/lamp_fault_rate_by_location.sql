-- Lit and faulty lamp entries per normalised registered location.
WITH d AS (
  SELECT device_id,
         sum(coalesce(len(list_filter(lights, lambda x: coalesce(x.light_state, false))), 0)) AS lit,
         sum(coalesce(len(list_filter(lights, lambda x: coalesce(x.light_state AND x.fault_detected, false))), 0)) AS faulty
  FROM readings GROUP BY device_id
), loc AS (
  SELECT id AS device_id, nullif(lower(trim(location_name)), '') AS location FROM devices
), g AS (
  SELECT location, count(*) AS devices, CAST(sum(lit) AS BIGINT) AS lit_lamps, CAST(sum(faulty) AS BIGINT) AS faulty_lamps
  FROM d LEFT JOIN loc USING (device_id) GROUP BY location
)
SELECT location, devices, lit_lamps, faulty_lamps,
       CASE WHEN lit_lamps = 0 THEN NULL ELSE faulty_lamps / lit_lamps END AS fault_rate
FROM g
