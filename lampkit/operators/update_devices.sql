-- Registry rows patched by update requests for known ids, in (requested_at, request_id) order;
-- for each field the last update naming it wins, null included.
WITH u AS (
  SELECT r.* FROM device_requests r WHERE action = 'update' AND device_id IN (SELECT id FROM devices)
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
SELECT d.id,
       CASE WHEN p.p_name IS NOT NULL THEN p.p_name.v ELSE d.name END AS name,
       CASE WHEN p.p_location_name IS NOT NULL THEN p.p_location_name.v ELSE d.location_name END AS location_name,
       CASE WHEN p.p_latitude IS NOT NULL THEN p.p_latitude.v ELSE d.latitude END AS latitude,
       CASE WHEN p.p_longitude IS NOT NULL THEN p.p_longitude.v ELSE d.longitude END AS longitude,
       CASE WHEN p.p_status IS NOT NULL THEN p.p_status.v ELSE d.status END AS status,
       d.created_at,
       coalesce(p.p_updated_at, d.updated_at) AS updated_at,
       CASE WHEN p.p_configuration IS NOT NULL THEN p.p_configuration.v ELSE d.configuration END AS configuration
FROM devices d LEFT JOIN p ON p.device_id = d.id
