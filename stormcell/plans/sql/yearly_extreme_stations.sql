WITH s AS (
  SELECT CAST(year(date) AS INTEGER) AS year, station, max(value) AS mx, min(value) AS mn
  FROM temperature_obs WHERE value IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
  GROUP BY 1, 2
), y AS (
  SELECT year, max(mx) AS max_value, min(mn) AS min_value FROM s GROUP BY year
)
SELECT y.year, y.max_value,
       (SELECT max(s.station) FROM s WHERE s.year = y.year AND s.mx = y.max_value) AS max_station,
       y.min_value,
       (SELECT min(s.station) FROM s WHERE s.year = y.year AND s.mn = y.min_value) AS min_station
FROM y
