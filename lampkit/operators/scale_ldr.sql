-- Raw counts scaled by integer division (x * 100 // 1030) and compared with the stored values.
SELECT id AS reading_id,
       CAST(CAST(ambient_light_raw AS BIGINT) * 100 // 1030 AS INTEGER) AS ambient_scaled,
       list_transform(lights, lambda x: CAST(CAST(x.ldr_raw AS BIGINT) * 100 // 1030 AS INTEGER)) AS ldr_scaled,
       coalesce(CAST(CAST(ambient_light_raw AS BIGINT) * 100 // 1030 AS DOUBLE) = ambient_light
                AND (lights IS NULL OR
                     (len(list_filter(lights, lambda x: coalesce(CAST(CAST(x.ldr_raw AS BIGINT) * 100 // 1030 AS DOUBLE) = x.ldr_value, false) = false)) = 0)),
                false) AS consistent
FROM readings
