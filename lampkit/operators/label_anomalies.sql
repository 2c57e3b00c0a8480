-- 1 when ambient light is more than two sample deviations from the device mean.
WITH s AS (
  SELECT device_id, avg(ambient_light) AS m, stddev_samp(ambient_light) AS sd FROM readings GROUP BY device_id
)
SELECT r.id AS reading_id,
       CAST(CASE WHEN coalesce(abs(r.ambient_light - s.m) > 2 * s.sd, false) THEN 1 ELSE 0 END AS INTEGER) AS target_anomaly
FROM readings r JOIN s USING (device_id)
