SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       sum(round(value * 10)) / 10.0 AS total
FROM precipitation_obs WHERE value IS NOT NULL AND date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31'
GROUP BY 1, 2, 3
