WITH r AS (
  SELECT CAST(year(date) AS INTEGER) AS year, station, value,
         row_number() OVER (PARTITION BY year(date) ORDER BY value, station) AS place
  FROM temperature_obs WHERE value IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
)
SELECT year, station, value AS min_value FROM r WHERE place = 1
