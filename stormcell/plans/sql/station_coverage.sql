SELECT station, year, count(DISTINCT date) AS n_days, count(*) AS n_readings,
       CAST(count(DISTINCT date) AS DOUBLE)
         / date_diff('day', make_date(year, 1, 1), make_date(year + 1, 1, 1)) AS coverage
FROM (SELECT station, date, CAST(year(date) AS INTEGER) AS year FROM temperature_obs WHERE value IS NOT NULL)
GROUP BY station, year
