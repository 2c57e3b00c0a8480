-- The 100 newest alerts (created_at, then id, descending).
SELECT id, device_id, alert_type, severity, message, light_id, latitude, longitude, status, created_at, resolved_at
FROM alerts ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 100
