-- Rows, time range and devices of the default training set, and its 33 columns.
WITH r AS (
  SELECT * FROM readings
  WHERE "timestamp" BETWEEN TIMESTAMP '2025-05-01 00:00:00' AND TIMESTAMP '2025-05-31 00:00:00'
), t AS (
  SELECT * FROM r WHERE device_id IN (SELECT device_id FROM r GROUP BY device_id HAVING count(*) >= 100)
)
SELECT count(*) AS total_records, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(DISTINCT device_id) AS devices, CAST(33 AS INTEGER) AS columns
FROM t
