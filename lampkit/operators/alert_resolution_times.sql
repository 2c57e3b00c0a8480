-- Alert counts by status and resolve times per (alert type, severity).
SELECT alert_type, severity, count(*) AS alerts,
       count(*) FILTER (WHERE status = 'open') AS open_alerts,
       count(*) FILTER (WHERE status = 'acknowledged') AS acknowledged_alerts,
       count(*) FILTER (WHERE status = 'resolved') AS resolved_alerts,
       avg(date_diff('microsecond', created_at, resolved_at) / 3600000000.0)
         FILTER (WHERE status = 'resolved' AND resolved_at IS NOT NULL) AS mean_hours_to_resolve,
       max(date_diff('microsecond', created_at, resolved_at) / 3600000000.0)
         FILTER (WHERE status = 'resolved' AND resolved_at IS NOT NULL) AS max_hours_to_resolve
FROM alerts GROUP BY alert_type, severity
