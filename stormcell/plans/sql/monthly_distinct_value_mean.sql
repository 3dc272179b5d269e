SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, avg(DISTINCT value) AS mean
FROM temperature_obs WHERE value IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31' AND value > 10
GROUP BY 1, 2
