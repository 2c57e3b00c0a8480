-- Distinct reporting device ids with row count and first and last timestamp.
SELECT device_id, count(*) AS readings, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM readings GROUP BY device_id
