-- Each device's reading with the greatest (timestamp, id).
SELECT * EXCLUDE (rk) FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, id DESC) AS rk FROM readings
) WHERE rk = 1
