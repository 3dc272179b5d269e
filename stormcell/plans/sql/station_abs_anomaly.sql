WITH m AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
         round((round(max(value) * 10) + round(min(value) * 10)) / 2.0) AS mid_t
  FROM temperature_obs WHERE value IS NOT NULL AND station IN (SELECT station FROM regional_stations) AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
  GROUP BY 1, 2, 3
), b AS (
  SELECT month, round(avg(mid_t)) AS base_t FROM m WHERE year BETWEEN 1950 AND 1980 GROUP BY month
)
SELECT m.year, m.month, abs(m.mid_t - b.base_t) / 10.0 AS difference FROM m JOIN b USING (month)
