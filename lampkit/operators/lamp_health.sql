-- Per (device, lamp id) over every lamp entry: entries, lit entries, lit-and-faulty entries, their
-- ratio, mean LDR while lit and the time of the last faulty entry.
WITH e AS (SELECT device_id, "timestamp", unnest(lights) AS lamp FROM readings),
f AS (
  SELECT device_id, lamp.id AS light_id, "timestamp", lamp.ldr_value AS ldr,
         coalesce(lamp.light_state, false) AS lit,
         coalesce(lamp.light_state, false) AND coalesce(lamp.fault_detected, false) AS faulty
  FROM e
), g AS (
  SELECT device_id, light_id, count(*) AS entries, count(*) FILTER (WHERE lit) AS lit_entries,
         count(*) FILTER (WHERE faulty) AS faulty_entries, avg(ldr) FILTER (WHERE lit) AS mean_lit_ldr,
         max("timestamp") FILTER (WHERE faulty) AS last_fault_at
  FROM f GROUP BY device_id, light_id
)
SELECT device_id, light_id, entries, lit_entries, faulty_entries,
       CASE WHEN lit_entries = 0 THEN NULL ELSE faulty_entries / lit_entries END AS fault_rate, mean_lit_ldr,
       last_fault_at
FROM g
