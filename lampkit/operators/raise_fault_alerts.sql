-- New fault alerts: per (device, lamp id) with a faulty entry and no open fault alert, one alert at
-- the earliest faulty reading (timestamp, then id).
WITH f AS (
  SELECT id, device_id, "timestamp", gps_latitude, gps_longitude,
         unnest(list_distinct(list_transform(list_filter(lights, lambda x: x.fault_detected), lambda x: x.id))) AS light_id
  FROM readings
), first AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, light_id ORDER BY "timestamp", id) AS rk
  FROM f WHERE light_id IS NOT NULL
)
SELECT device_id, light_id, id AS reading_id, "timestamp" AS created_at, 'fault' AS alert_type, 'high' AS severity,
       'Fault detected in light ' || CAST(light_id AS VARCHAR) AS message, gps_latitude AS latitude,
       gps_longitude AS longitude, 'open' AS status
FROM first
WHERE rk = 1 AND NOT EXISTS (
  SELECT 1 FROM alerts a WHERE a.alert_type = 'fault' AND a.status = 'open' AND a.device_id = first.device_id
    AND a.light_id = first.light_id)
