-- With no id given: the whole registry.
SELECT id, name, location_name, latitude, longitude, status, created_at, updated_at, configuration FROM devices
