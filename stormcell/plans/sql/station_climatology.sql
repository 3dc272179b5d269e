WITH d AS (
  SELECT station, date, (min(value) + max(value)) / 2 AS mid
  FROM temperature_obs WHERE value IS NOT NULL AND date BETWEEN DATE '1961-01-01' AND DATE '1990-12-31'
  GROUP BY station, date
), m AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station, avg(mid) AS mean
  FROM d GROUP BY 1, 2, 3
)
SELECT station, month, avg(mean) AS normal, count(*) AS n_years FROM m GROUP BY station, month
