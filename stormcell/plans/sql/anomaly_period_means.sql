WITH d AS (
  SELECT station, date, (min(value) + max(value)) / 2 AS mid
  FROM temperature_obs WHERE value IS NOT NULL AND station IN (SELECT station FROM regional_stations) AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
  GROUP BY station, date
), sm AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station, avg(mid) AS mean
  FROM d GROUP BY 1, 2, 3
), rm AS (
  SELECT year, month, avg(mean) AS mean FROM sm GROUP BY year, month
), b AS (
  SELECT month, avg(mean) AS baseline FROM rm WHERE year BETWEEN 1950 AND 1980 GROUP BY month
), an AS (
  SELECT rm.year, rm.month, rm.mean - b.baseline AS difference FROM rm JOIN b USING (month)
)
SELECT avg(difference) AS mean_all, avg(CASE WHEN year < 1980 THEN difference END) AS mean_before FROM an
