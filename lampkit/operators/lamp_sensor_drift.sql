-- Starts of faults with the slope of the last ten healthy sensor values since the lamp's fault before.
WITH listed AS (
  SELECT device_id, "timestamp" AS ts, id AS reading_id, unnest(lights) AS l, generate_subscripts(lights, 1) AS pos FROM readings
), checks AS (
  SELECT device_id, l.id AS light_id, ts, reading_id, coalesce(l.fault_detected, false) AS faulty, l.ldr_value AS ldr
  FROM listed WHERE l.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id, l.id ORDER BY pos DESC) = 1 AND l.light_state
), o AS (
  SELECT *, row_number() OVER w AS n, lag(faulty) OVER w AS was_faulty
  FROM checks WINDOW w AS (PARTITION BY device_id, light_id ORDER BY ts, reading_id)
), starts AS (
  SELECT s.*, (SELECT coalesce(max(p.n), 0) FROM o p WHERE p.device_id = s.device_id AND p.light_id = s.light_id AND p.faulty AND p.n < s.n) AS prev
  FROM o s WHERE s.faulty AND coalesce(NOT s.was_faulty, true)
), run AS (
  SELECT s.device_id, s.light_id, s.reading_id, s.ts, h.ldr,
         row_number() OVER (PARTITION BY s.reading_id, s.light_id ORDER BY h.n DESC) AS back
  FROM starts s LEFT JOIN o h ON h.device_id = s.device_id AND h.light_id = s.light_id AND h.n > s.prev AND h.n < s.n AND h.ldr IS NOT NULL
)
SELECT device_id, light_id, reading_id, ts AS fault_at, count(ldr) AS run_up,
       CASE WHEN count(ldr) > 1 THEN regr_slope(ldr, -back) END AS slope
FROM run WHERE back <= 10 GROUP BY device_id, light_id, reading_id, ts
