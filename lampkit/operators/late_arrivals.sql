-- Per device (clock after 2000): readings, those stored over 300 s late, and the worst delay.
SELECT device_id, count(*) AS readings,
       count(*) FILTER (WHERE date_diff('microsecond', "timestamp", created_at) / 1000000.0 > 300) AS late_readings,
       max(date_diff('microsecond', "timestamp", created_at) / 1000000.0) / 3600.0 AS max_delay_hours
FROM readings WHERE "timestamp" >= TIMESTAMP '2000-01-01 00:00:00'
GROUP BY device_id
