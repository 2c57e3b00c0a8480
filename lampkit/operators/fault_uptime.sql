-- Fault alerts since 2025-05-01 (30 days before as_of) per registered device, and the uptime figure.
WITH c AS (
  SELECT device_id, count(*) AS n FROM alerts
  WHERE alert_type = 'fault' AND created_at >= TIMESTAMP '2025-05-01 00:00:00' GROUP BY device_id
)
SELECT d.id AS device_id, coalesce(c.n, 0) AS fault_count, 100.0 - coalesce(c.n, 0) / 30.0 * 100.0 AS uptime_percent
FROM devices d LEFT JOIN c ON c.device_id = d.id
