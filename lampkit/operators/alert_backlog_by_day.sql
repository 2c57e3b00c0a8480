-- Alerts open at the end of each day up to 2025-05-30, per severity.
WITH d AS (
  SELECT CAST(unnest(generate_series(CAST(CAST(min(created_at) AS DATE) AS TIMESTAMP), TIMESTAMP '2025-05-30', INTERVAL 1 DAY)) AS DATE) AS date
  FROM alerts
), s AS (SELECT DISTINCT severity FROM alerts)
SELECT d.date, s.severity,
       (SELECT count(*) FROM alerts a
        WHERE a.severity IS NOT DISTINCT FROM s.severity AND a.created_at < d.date + INTERVAL 1 DAY
          AND coalesce(a.resolved_at >= d.date + INTERVAL 1 DAY, a.status IS DISTINCT FROM 'resolved')) AS open_alerts
FROM d CROSS JOIN s
