WITH t AS (SELECT station, date, max(value) AS max_temp FROM temperature_obs WHERE value IS NOT NULL GROUP BY station, date),
p AS (SELECT station, max(value) AS max_precip FROM precipitation_obs WHERE value IS NOT NULL GROUP BY station)
SELECT station, max_precip, max_temp FROM t JOIN p USING (station)
WHERE max_temp BETWEEN 20 AND 30 AND max_precip BETWEEN 10 AND 20
