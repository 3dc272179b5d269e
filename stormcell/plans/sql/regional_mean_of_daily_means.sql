WITH d AS (
  SELECT date, avg(value) AS day_mean
  FROM precipitation_obs WHERE value IS NOT NULL AND date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31' AND station IN (SELECT station FROM regional_stations)
  GROUP BY date
)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, avg(day_mean) AS mean
FROM d GROUP BY 1, 2
