SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       avg(value) AS mean
FROM temperature_obs WHERE value IS NOT NULL
GROUP BY 1, 2, 3
