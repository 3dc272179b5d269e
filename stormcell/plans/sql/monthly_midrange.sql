SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       round((round(max(value) * 10) + round(min(value) * 10)) / 2.0) / 10.0 AS midrange
FROM temperature_obs WHERE value IS NOT NULL AND date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2, 3
