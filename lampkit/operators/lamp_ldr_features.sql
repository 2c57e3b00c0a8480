-- Mean, sample deviation, min and max of the four lamp LDR values (by lamp id, last entry wins).
WITH v AS (
  SELECT id, list_filter([(list_filter(lights, lambda x: x.id = 1)[-1]).ldr_value, (list_filter(lights, lambda x: x.id = 2)[-1]).ldr_value, (list_filter(lights, lambda x: x.id = 3)[-1]).ldr_value, (list_filter(lights, lambda x: x.id = 4)[-1]).ldr_value], lambda x: x IS NOT NULL) AS vals FROM readings
)
SELECT id AS reading_id,
       CASE WHEN len(vals) > 0 THEN list_sum(vals) / len(vals) END AS mean_light_ldr,
       CASE WHEN len(vals) > 1 THEN sqrt(list_sum(list_transform(vals, lambda x: (x - list_sum(vals) / len(vals)) * (x - list_sum(vals) / len(vals)))) / (len(vals) - 1)) END AS std_light_ldr,
       list_min(vals) AS min_light_ldr, list_max(vals) AS max_light_ldr
FROM v
