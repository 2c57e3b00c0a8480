-- With no id given: the alert the dashboard shows first, the newest open one.
SELECT id, device_id, alert_type, severity, message, light_id, latitude, longitude, status, created_at, resolved_at
FROM alerts WHERE id = (SELECT id FROM alerts WHERE status = 'open' ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 1)
