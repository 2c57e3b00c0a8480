-- Readings from 2025-05-01 to 2025-05-31 of devices with at least 100 such rows.
WITH r AS (
  SELECT id, device_id, "timestamp" FROM readings
  WHERE "timestamp" BETWEEN TIMESTAMP '2025-05-01 00:00:00' AND TIMESTAMP '2025-05-31 00:00:00'
)
SELECT id, device_id, "timestamp" FROM r
WHERE device_id IN (SELECT device_id FROM r GROUP BY device_id HAVING count(*) >= 100)
