-- Accepted telemetry lines as readings. A line is accepted when it is one JSON object whose
-- required fields have their JSON types: integer timestamp, numeric ambient_light, integer
-- ambient_light_raw, gps object with boolean valid, lights array of objects with integer id,
-- numeric ldr_value, integer ldr_raw and four booleans, and system with boolean is_dark and
-- integer counts. Coordinates are kept only with a GPS fix; the path device id is used.
WITH p AS (
  SELECT msg_id, device_id, CASE WHEN coalesce(json_valid(payload), false) THEN payload END AS j
  FROM raw_messages
), c AS (
  SELECT * FROM p
  WHERE json_type(j) = 'OBJECT'
    AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.ambient_light') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
    AND json_type(j, '$.ambient_light_raw') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.gps') = 'OBJECT'
    AND json_type(j, '$.gps.valid') = 'BOOLEAN'
    AND json_type(j, '$.lights') = 'ARRAY'
    AND json_type(j, '$.system') = 'OBJECT'
    AND json_type(j, '$.system.is_dark') = 'BOOLEAN'
    AND json_type(j, '$.system.active_lights') IN ('BIGINT', 'UBIGINT')
    AND json_type(j, '$.system.faulty_lights') IN ('BIGINT', 'UBIGINT')
    AND coalesce(list_bool_and(list_transform(CAST(json_extract(j, '$.lights[*]') AS JSON[]), lambda e:
          json_type(e) = 'OBJECT'
          AND coalesce(json_type(e, '$.id') IN ('BIGINT', 'UBIGINT'), false)
          AND coalesce(json_type(e, '$.ldr_value') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
          AND coalesce(json_type(e, '$.ldr_raw') IN ('BIGINT', 'UBIGINT'), false)
          AND coalesce(json_type(e, '$.ir_sensor') = 'BOOLEAN', false)
          AND coalesce(json_type(e, '$.light_state') = 'BOOLEAN', false)
          AND coalesce(json_type(e, '$.fault_detected') = 'BOOLEAN', false)
          AND coalesce(json_type(e, '$.sms_sent') = 'BOOLEAN', false))), true)
)
SELECT msg_id AS source_msg_id, device_id,
       make_timestamp(CAST(json_extract(j, '$.timestamp') AS BIGINT) * 1000) AS "timestamp",
       CAST(json_extract(j, '$.ambient_light') AS DOUBLE) AS ambient_light,
       CAST(json_extract(j, '$.ambient_light_raw') AS INTEGER) AS ambient_light_raw,
       CASE WHEN CAST(json_extract(j, '$.gps.valid') AS BOOLEAN)
             AND json_type(j, '$.gps.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(j, '$.gps.latitude') AS DOUBLE) END AS gps_latitude,
       CASE WHEN CAST(json_extract(j, '$.gps.valid') AS BOOLEAN)
             AND json_type(j, '$.gps.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(j, '$.gps.longitude') AS DOUBLE) END AS gps_longitude,
       CAST(json_extract(j, '$.gps.valid') AS BOOLEAN) AS gps_valid,
       CAST(json_extract(j, '$.lights') AS STRUCT(id INTEGER, ldr_value DOUBLE, ldr_raw INTEGER,
            ir_sensor BOOLEAN, light_state BOOLEAN, fault_detected BOOLEAN, sms_sent BOOLEAN)[]) AS lights,
       CAST(json_extract(j, '$.system.is_dark') AS BOOLEAN) AS is_dark,
       CAST(json_extract(j, '$.system.active_lights') AS INTEGER) AS active_lights_count,
       CAST(json_extract(j, '$.system.faulty_lights') AS INTEGER) AS faulty_lights_count
FROM c
