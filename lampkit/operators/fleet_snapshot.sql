-- Every registered device with its newest reading (greatest timestamp, then id), nulls when silent.
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, id DESC) AS rk FROM readings
)
SELECT d.id AS device_id, d.name, d.status, n.id AS reading_id, n."timestamp", n.ambient_light,
       n.active_lights_count, n.faulty_lights_count, n.gps_valid
FROM devices d LEFT JOIN (SELECT * FROM n WHERE rk = 1) n ON n.device_id = d.id
