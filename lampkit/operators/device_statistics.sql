-- Per registered device over readings since 2025-05-30 (24 hours before as_of); zeros when silent.
WITH s AS (
  SELECT device_id, count(*) AS n, avg(ambient_light) AS amb, max(faulty_lights_count) AS mf,
         avg(active_lights_count) AS aa
  FROM readings WHERE "timestamp" >= TIMESTAMP '2025-05-30 00:00:00' GROUP BY device_id
)
SELECT d.id AS device_id, coalesce(s.n, 0) AS total_readings, coalesce(s.amb, 0.0) AS avg_ambient_light,
       CAST(coalesce(s.mf, 0) AS INTEGER) AS max_faulty_lights, coalesce(s.aa, 0.0) AS avg_active_lights
FROM devices d LEFT JOIN s ON s.device_id = d.id
