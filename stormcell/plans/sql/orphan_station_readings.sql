SELECT 'temperature' AS feed, station, count(*) AS n FROM temperature_obs
WHERE station NOT IN (SELECT station FROM weather_stations WHERE station IS NOT NULL) GROUP BY station
UNION ALL
SELECT 'precipitation' AS feed, station, count(*) AS n FROM precipitation_obs
WHERE station NOT IN (SELECT station FROM weather_stations WHERE station IS NOT NULL) GROUP BY station
