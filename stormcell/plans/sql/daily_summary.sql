SELECT station, date, min(value) AS min_value, max(value) AS max_value,
       (min(value) + max(value)) / 2 AS midrange, avg(value) AS mean
FROM temperature_obs WHERE value IS NOT NULL AND date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
GROUP BY station, date
