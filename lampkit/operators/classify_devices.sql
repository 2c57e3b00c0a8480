-- Dashboard list and map classes from status and the newest reading.
WITH n AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, id DESC) AS rk FROM readings
), s AS (
  SELECT d.id AS device_id, d.status, n.id AS rid, coalesce(n.faulty_lights_count, 0) AS f,
         coalesce(n.active_lights_count, 0) AS a
  FROM devices d LEFT JOIN (SELECT * FROM n WHERE rk = 1) n ON n.device_id = d.id
)
SELECT device_id,
       CASE WHEN status IS NULL OR status <> 'active' THEN 'maintenance' WHEN f > 0 THEN 'inactive' ELSE 'active' END AS list_class,
       CASE WHEN rid IS NULL THEN 'no_data' WHEN f > 0 THEN 'faulty' WHEN a > 0 THEN 'lit' ELSE 'idle' END AS map_class
FROM s
