-- Bounding box and count of devices with both coordinates.
SELECT min(latitude) AS min_latitude, max(latitude) AS max_latitude, min(longitude) AS min_longitude,
       max(longitude) AS max_longitude, count(*) AS located_devices
FROM devices WHERE latitude IS NOT NULL AND longitude IS NOT NULL
