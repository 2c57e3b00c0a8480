-- Lamps whose newest check is faulty, with the start of that fault, and lamps with an unresolved fault alert.
WITH listed AS (
  SELECT device_id, "timestamp" AS ts, id AS reading_id, unnest(lights) AS l, generate_subscripts(lights, 1) AS pos FROM readings
), checks AS (
  SELECT device_id, l.id AS light_id, ts, reading_id, coalesce(l.fault_detected, false) AS faulty, l.ldr_value AS ldr
  FROM listed WHERE l.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id, l.id ORDER BY pos DESC) = 1 AND l.light_state
), past AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, light_id ORDER BY ts DESC, reading_id DESC) AS age FROM checks WHERE ts <= TIMESTAMP '2025-05-31'
), healthy AS (
  SELECT device_id, light_id, min(age) AS age FROM past WHERE NOT faulty GROUP BY ALL
), lamps AS (
  SELECT p.device_id, p.light_id, bool_or(p.age = 1 AND p.faulty) AS faulty_now,
         min(CASE WHEN p.faulty AND p.age < coalesce(h.age, 1e18) THEN p.ts END) AS faulty_since
  FROM past p LEFT JOIN healthy h USING (device_id, light_id) GROUP BY ALL
), open AS (
  SELECT device_id, light_id, count(*) AS open_alerts, min(created_at) AS oldest_alert_at FROM alerts
  WHERE alert_type = 'fault' AND light_id IS NOT NULL AND status IS DISTINCT FROM 'resolved' GROUP BY ALL
)
SELECT device_id, light_id, d.location_name, faulty_now, faulty_since, coalesce(open_alerts, 0) AS open_alerts, oldest_alert_at
FROM lamps FULL JOIN open USING (device_id, light_id) LEFT JOIN devices d ON d.id = device_id
WHERE faulty_now OR open_alerts IS NOT NULL
