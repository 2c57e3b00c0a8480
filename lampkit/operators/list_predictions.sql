-- Each device's newest 100 stored predictions (timestamp, then id, descending), ranked.
SELECT device_id, CAST(rk AS INTEGER) AS rank, id, prediction_type, "timestamp", prediction_value, prediction_label,
       confidence, features, model_version, model_name, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, id DESC) AS rk FROM predictions)
WHERE rk <= 100
