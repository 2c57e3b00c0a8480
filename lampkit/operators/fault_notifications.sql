-- One notice per (device, lamp id, dark period) at the first reading that is dark (ambient > 20),
-- has a GPS fix, sees motion and reads the lamp's LDR above 50; daylight (<= 20) starts a new period.
WITH p AS (
  SELECT *, sum(CASE WHEN ambient_light <= 20 THEN 1 ELSE 0 END)
              OVER (PARTITION BY device_id ORDER BY "timestamp", id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
  FROM readings
), c AS (
  SELECT device_id, period, id, "timestamp", gps_latitude, gps_longitude,
         unnest(list_distinct(list_transform(list_filter(lights, lambda x: coalesce(x.ir_sensor AND x.ldr_value > 50, false)), lambda x: x.id))) AS light_id
  FROM p WHERE ambient_light > 20 AND gps_valid
), r AS (
  SELECT *, row_number() OVER (PARTITION BY device_id, light_id, period ORDER BY "timestamp", id) AS rk FROM c
)
SELECT device_id, light_id, id AS reading_id, "timestamp", gps_latitude, gps_longitude FROM r WHERE rk = 1
