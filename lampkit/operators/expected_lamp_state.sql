-- Each lamp entry against the switching rule: on exactly when ambient > 20 and motion is seen.
WITH l AS (
  SELECT id, ambient_light, unnest(range(1, len(lights) + 1)) AS position, unnest(lights) AS lamp FROM readings
)
SELECT id AS reading_id, CAST(position AS INTEGER) AS position, lamp.id AS light_id,
       ambient_light > 20 AS is_dark, (ambient_light > 20) AND lamp.ir_sensor AS expected_on,
       lamp.light_state AS light_state, ((ambient_light > 20) AND lamp.ir_sensor) = lamp.light_state AS matches
FROM l
