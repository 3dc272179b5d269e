WITH t AS (SELECT station, max(value) AS max_temp FROM temperature_obs WHERE value IS NOT NULL GROUP BY station),
p AS (SELECT station, max(value) AS max_precip FROM precipitation_obs WHERE value IS NOT NULL GROUP BY station)
SELECT station, max_temp, max_precip FROM t JOIN p USING (station)
WHERE max_temp > 25 AND max_temp < 30 AND max_precip > 100 AND max_precip < 200
