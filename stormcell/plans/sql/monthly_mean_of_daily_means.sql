WITH d AS (
  SELECT station, date, avg(value) AS day_value
  FROM temperature_obs WHERE value IS NOT NULL AND date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
  GROUP BY station, date
)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
       avg(day_value) AS mean
FROM d GROUP BY 1, 2, 3
