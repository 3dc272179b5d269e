WITH t AS (SELECT station, date, max(value) AS max_temp FROM temperature_obs WHERE value IS NOT NULL GROUP BY station, date),
p AS (SELECT station, date, max(value) AS max_precip FROM precipitation_obs WHERE value IS NOT NULL GROUP BY station, date)
SELECT station, date, max_temp, max_precip FROM t JOIN p USING (station, date)
WHERE max_temp BETWEEN 25 AND 30 AND max_precip BETWEEN 10 AND 20
