SELECT station, date, time, value, quality, loaded_at FROM temperature_obs
WHERE station IN (SELECT station FROM regional_stations)
