SELECT station, max(value) AS max_value FROM temperature_obs WHERE value IS NOT NULL GROUP BY station
