WITH t AS (SELECT station, max(value) AS max_temp FROM temperature_obs WHERE value IS NOT NULL GROUP BY station),
d AS (SELECT station, date, sum(round(value * 10)) / 10.0 AS total FROM precipitation_obs WHERE value IS NOT NULL GROUP BY station, date),
p AS (SELECT station, max(total) AS max_daily_precip FROM d GROUP BY station)
SELECT station, max_temp, max_daily_precip FROM t JOIN p USING (station)
WHERE max_temp > 25 AND max_temp < 30 AND max_daily_precip > 100 AND max_daily_precip < 200
