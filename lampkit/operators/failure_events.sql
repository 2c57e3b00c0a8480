-- Resolved fault alerts as failure events.
SELECT id AS alert_id, device_id, light_id, created_at AS failure_time, resolved_at
FROM alerts WHERE alert_type = 'fault' AND status = 'resolved'
