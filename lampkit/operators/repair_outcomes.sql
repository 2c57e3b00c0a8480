-- Each repair with the lamp's first faulty check after it and the healthy checks before that.
WITH listed AS (
  SELECT device_id, "timestamp" AS ts, id AS reading_id, unnest(lights) AS l, generate_subscripts(lights, 1) AS pos FROM readings
), checks AS (
  SELECT device_id, l.id AS light_id, ts, reading_id, coalesce(l.fault_detected, false) AS faulty, l.ldr_value AS ldr
  FROM listed WHERE l.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id, l.id ORDER BY pos DESC) = 1 AND l.light_state
), repairs AS (
  SELECT id AS alert_id, device_id, light_id, resolved_at FROM alerts
  WHERE alert_type = 'fault' AND status = 'resolved' AND light_id IS NOT NULL AND resolved_at IS NOT NULL
), next AS (
  SELECT r.*, (SELECT min(c.ts) FROM checks c WHERE c.device_id = r.device_id AND c.light_id = r.light_id AND c.faulty
               AND c.ts > r.resolved_at AND c.ts <= TIMESTAMP '2025-05-31') AS next_fault_at
  FROM repairs r
)
SELECT n.alert_id, n.device_id, n.light_id, n.resolved_at, n.next_fault_at,
       date_diff('microsecond', n.resolved_at, n.next_fault_at) / 3600000000.0 AS hours_held, count(c.ts) AS healthy_checks
FROM next n LEFT JOIN checks c ON c.device_id = n.device_id AND c.light_id = n.light_id AND NOT c.faulty AND c.ts > n.resolved_at
  AND c.ts <= TIMESTAMP '2025-05-31' AND (n.next_fault_at IS NULL OR c.ts < n.next_fault_at)
GROUP BY ALL
