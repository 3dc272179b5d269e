SELECT station, date, sum(round(value * 10)) / 10.0 AS total
FROM precipitation_obs WHERE value IS NOT NULL
GROUP BY station, date
