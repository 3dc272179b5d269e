WITH m AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station,
         sum(round(value * 10)) / 10.0 AS total
  FROM precipitation_obs WHERE value IS NOT NULL AND date BETWEEN DATE '1993-01-01' AND DATE '2016-12-31' AND station IN (SELECT station FROM regional_stations)
  GROUP BY 1, 2, 3
), r AS (
  SELECT year, month, avg(total) AS mean_total FROM m GROUP BY year, month
), b AS (
  SELECT month, avg(mean_total) AS baseline FROM r WHERE year BETWEEN 1993 AND 2005 GROUP BY month
)
SELECT r.year, r.month, r.mean_total, b.baseline, r.mean_total - b.baseline AS difference,
       CASE WHEN b.baseline <> 0 THEN r.mean_total / b.baseline END AS ratio
FROM r JOIN b USING (month)
