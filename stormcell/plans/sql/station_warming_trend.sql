WITH d AS (
  SELECT station, date, (min(value) + max(value)) / 2 AS mid
  FROM temperature_obs WHERE value IS NOT NULL AND date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
  GROUP BY station, date
), m AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station, avg(mid) AS mean
  FROM d GROUP BY 1, 2, 3
), a AS (
  SELECT station, year, avg(mean) AS annual_mean FROM m GROUP BY station, year
)
SELECT station, count(*) AS n_years, 10 * regr_slope(annual_mean, CAST(year AS DOUBLE)) AS slope_per_decade,
       avg(annual_mean) AS mean_value
FROM a GROUP BY station HAVING count(*) >= 10
