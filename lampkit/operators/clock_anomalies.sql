-- Devices with boot-relative (before 2000) or future (over a day past storage) timestamps.
WITH c AS (
  SELECT device_id, count(*) AS readings,
         count(*) FILTER (WHERE "timestamp" < TIMESTAMP '2000-01-01 00:00:00') AS boot_relative,
         count(*) FILTER (WHERE "timestamp" > created_at + INTERVAL 1 DAY) AS future
  FROM readings GROUP BY device_id
)
SELECT device_id, readings, boot_relative, future, (boot_relative + future) / readings AS share
FROM c WHERE boot_relative + future > 0
