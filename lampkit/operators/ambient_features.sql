-- Squared and log(1 + x) ambient light; the log is null at -1 or below.
SELECT id AS reading_id, ambient_light * ambient_light AS ambient_light_squared,
       CASE WHEN ambient_light > -1 THEN ln(1 + ambient_light) END AS ambient_light_log
FROM readings
