-- The registry plus each newly registered id from its earliest registration request.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY requested_at, request_id) AS rk
  FROM device_requests WHERE action = 'register'
)
SELECT id, name, location_name, latitude, longitude, status, created_at, updated_at, configuration FROM devices
UNION ALL
SELECT device_id, name, location_name, latitude, longitude, coalesce(status, 'active'), requested_at, requested_at,
       configuration
FROM r WHERE rk = 1 AND device_id NOT IN (SELECT id FROM devices)
