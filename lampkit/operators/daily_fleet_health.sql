-- One fleet health line per calendar day of the reading timestamps.
SELECT CAST("timestamp" AS DATE) AS date, count(*) AS readings, count(DISTINCT device_id) AS devices,
       count(*) FILTER (WHERE is_dark) AS dark_readings, count(*) FILTER (WHERE gps_valid) AS gps_fixes,
       CAST(coalesce(sum(len(lights)), 0) AS BIGINT) AS lamp_entries,
       CAST(coalesce(sum(len(list_filter(lights, lambda x: coalesce(x.light_state, false)))), 0) AS BIGINT) AS lit_lamps,
       CAST(coalesce(sum(len(list_filter(lights, lambda x: coalesce(x.fault_detected, false)))), 0) AS BIGINT) AS faulty_lamps,
       count(*) FILTER (WHERE faulty_lights_count > 0) AS readings_with_fault
FROM readings GROUP BY CAST("timestamp" AS DATE)
