-- Each lamp entry's fault rule (lit and LDR above 50) against its reported flag.
WITH l AS (
  SELECT id, unnest(range(1, len(lights) + 1)) AS position, unnest(lights) AS lamp FROM readings
)
SELECT id AS reading_id, CAST(position AS INTEGER) AS position, lamp.id AS light_id,
       lamp.light_state AND lamp.ldr_value > 50 AS fault, lamp.fault_detected AS reported,
       (lamp.light_state AND lamp.ldr_value > 50) = lamp.fault_detected AS agrees
FROM l
