-- The request log merged as an upsert in (requested_at, request_id) order: an id exists from the
-- start or from its first registration; only updates after that point patch it.
WITH reg AS (
  SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY requested_at, request_id) AS rk
  FROM device_requests WHERE action = 'register'
), base AS (
  SELECT id, name, location_name, latitude, longitude, status, created_at, updated_at, configuration,
         NULL::TIMESTAMP AS since_at, NULL::BIGINT AS since_id FROM devices
  UNION ALL
  SELECT device_id, name, location_name, latitude, longitude, coalesce(status, 'active'), requested_at,
         requested_at, configuration, requested_at, request_id
  FROM reg WHERE rk = 1 AND device_id NOT IN (SELECT id FROM devices)
), u AS (
  SELECT r.* FROM device_requests r JOIN base b ON r.device_id = b.id
  WHERE r.action = 'update' AND (b.since_at IS NULL OR r.requested_at > b.since_at
        OR (r.requested_at = b.since_at AND r.request_id > b.since_id))
), p AS (
  SELECT device_id,
    arg_max({'v': name}, [epoch_us(requested_at), request_id]) FILTER (WHERE list_contains(fields, 'name')) AS p_name,
    arg_max({'v': location_name}, [epoch_us(requested_at), request_id]) FILTER (WHERE list_contains(fields, 'location_name')) AS p_location_name,
    arg_max({'v': latitude}, [epoch_us(requested_at), request_id]) FILTER (WHERE list_contains(fields, 'latitude')) AS p_latitude,
    arg_max({'v': longitude}, [epoch_us(requested_at), request_id]) FILTER (WHERE list_contains(fields, 'longitude')) AS p_longitude,
    arg_max({'v': status}, [epoch_us(requested_at), request_id]) FILTER (WHERE list_contains(fields, 'status')) AS p_status,
    arg_max({'v': configuration}, [epoch_us(requested_at), request_id]) FILTER (WHERE list_contains(fields, 'configuration')) AS p_configuration,
    arg_max(requested_at, [epoch_us(requested_at), request_id]) AS p_updated_at
  FROM u GROUP BY device_id
)
SELECT b.id,
       CASE WHEN p.p_name IS NOT NULL THEN p.p_name.v ELSE b.name END AS name,
       CASE WHEN p.p_location_name IS NOT NULL THEN p.p_location_name.v ELSE b.location_name END AS location_name,
       CASE WHEN p.p_latitude IS NOT NULL THEN p.p_latitude.v ELSE b.latitude END AS latitude,
       CASE WHEN p.p_longitude IS NOT NULL THEN p.p_longitude.v ELSE b.longitude END AS longitude,
       CASE WHEN p.p_status IS NOT NULL THEN p.p_status.v ELSE b.status END AS status,
       b.created_at,
       coalesce(p.p_updated_at, b.updated_at) AS updated_at,
       CASE WHEN p.p_configuration IS NOT NULL THEN p.p_configuration.v ELSE b.configuration END AS configuration
FROM base b LEFT JOIN p ON p.device_id = b.id
