-- Failure-type predictions per device, and how many were followed by a fault alert of the same
-- device within 24 hours (after the scored reading's time, up to and including 24 h later).
WITH p AS (
  SELECT p.device_id, p.prediction_label,
         EXISTS (SELECT 1 FROM alerts a WHERE a.device_id = p.device_id AND a.alert_type = 'fault'
                 AND a.created_at > p."timestamp" AND a.created_at <= p."timestamp" + INTERVAL 24 HOUR) AS hit
  FROM predictions p WHERE p.prediction_type = 'failure'
)
SELECT device_id, count(*) FILTER (WHERE prediction_label = 'failure') AS predicted_failures,
       count(*) FILTER (WHERE prediction_label = 'failure' AND hit) AS hits,
       count(*) FILTER (WHERE prediction_label = 'normal') AS normal_predictions,
       count(*) FILTER (WHERE prediction_label = 'normal' AND hit) AS false_calm
FROM p GROUP BY device_id
