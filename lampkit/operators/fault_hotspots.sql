-- The 20 devices with most fault alerts since 2025-05-01, ties by device id.
WITH c AS (
  SELECT device_id, count(*) AS fault_alerts, count(*) FILTER (WHERE status = 'open') AS open_faults,
         count(DISTINCT light_id) AS lamps_affected
  FROM alerts WHERE alert_type = 'fault' AND created_at >= TIMESTAMP '2025-05-01 00:00:00' GROUP BY device_id
), r AS (
  SELECT *, row_number() OVER (ORDER BY fault_alerts DESC, device_id ASC) AS rk FROM c
)
SELECT CAST(rk AS INTEGER) AS rank, r.device_id, d.name, d.location_name, fault_alerts, open_faults, lamps_affected
FROM r LEFT JOIN devices d ON d.id = r.device_id WHERE rk <= 20
