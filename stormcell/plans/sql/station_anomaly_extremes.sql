WITH d AS (
  SELECT station, date, (min(value) + max(value)) / 2 AS mid
  FROM temperature_obs WHERE value IS NOT NULL AND date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
  GROUP BY station, date
), m AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station, avg(mid) AS mean
  FROM d GROUP BY 1, 2, 3
), n AS (
  SELECT station, month, avg(mean) AS normal FROM m WHERE year BETWEEN 1961 AND 1990 GROUP BY station, month
), a AS (
  SELECT m.station, m.year, m.month, m.mean - n.normal AS anomaly FROM m JOIN n USING (station, month)
), r AS (
  SELECT station, 'warm' AS direction, year, month, anomaly,
         row_number() OVER (PARTITION BY station ORDER BY round(anomaly, 9) DESC, year, month) AS rank FROM a
  UNION ALL
  SELECT station, 'cold' AS direction, year, month, anomaly,
         row_number() OVER (PARTITION BY station ORDER BY round(-anomaly, 9) DESC, year, month) AS rank FROM a
)
SELECT station, direction, CAST(rank AS INTEGER) AS rank, year, month, anomaly FROM r WHERE rank <= 3
