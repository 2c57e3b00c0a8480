-- Readings stored since 2025-05-30 plus the earlier readings of the same devices.
WITH f AS (
  SELECT id AS reading_id, device_id, "timestamp", coalesce(created_at >= TIMESTAMP '2025-05-30 00:00:00', false) AS is_new
  FROM readings
)
SELECT reading_id, device_id, "timestamp", is_new FROM f
WHERE device_id IN (SELECT device_id FROM f WHERE is_new)
