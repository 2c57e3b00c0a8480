-- Lamps on and on-and-faulty per reading, compared with the controller's summary counts.
WITH c AS (
  SELECT id, active_lights_count, faulty_lights_count,
         CAST(CASE WHEN lights IS NULL THEN NULL
                   ELSE len(list_filter(lights, lambda x: coalesce(x.light_state, false))) END AS INTEGER) AS lamps_on,
         CAST(CASE WHEN lights IS NULL THEN NULL
                   ELSE len(list_filter(lights, lambda x: coalesce(x.light_state AND x.fault_detected, false))) END AS INTEGER) AS lamps_faulty
  FROM readings
)
SELECT id AS reading_id, lamps_on, lamps_faulty,
       coalesce(lamps_on = active_lights_count AND lamps_faulty = faulty_lights_count, false) AS summary_matches
FROM c
