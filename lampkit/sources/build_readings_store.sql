-- Every reading with the time it is filed under: its own, or its storage time if its clock is wrong.
SELECT *, CAST(event_time AS DATE) AS date
FROM (
  SELECT *, CASE WHEN created_at IS NOT NULL AND ("timestamp" < TIMESTAMP '2000-01-01' OR "timestamp" > created_at + INTERVAL 1 DAY)
                 THEN created_at ELSE "timestamp" END AS event_time
  FROM readings
)
