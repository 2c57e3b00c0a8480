-- Alerts with resolve requests become resolved at their latest request time.
WITH r AS (SELECT alert_id, max(requested_at) AS t FROM alert_resolves GROUP BY alert_id)
SELECT a.id, a.device_id, a.alert_type, a.severity, a.message, a.light_id, a.latitude, a.longitude,
       CASE WHEN r.t IS NOT NULL THEN 'resolved' ELSE a.status END AS status, a.created_at,
       CASE WHEN r.t IS NOT NULL THEN r.t ELSE a.resolved_at END AS resolved_at
FROM alerts a LEFT JOIN r ON r.alert_id = a.id
