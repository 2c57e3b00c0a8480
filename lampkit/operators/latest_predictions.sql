-- Each device's newest stored prediction of any type.
SELECT device_id, id, prediction_type, "timestamp", prediction_value, prediction_label, confidence, features,
       model_version, model_name, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY "timestamp" DESC, id DESC) AS rk FROM predictions)
WHERE rk = 1
