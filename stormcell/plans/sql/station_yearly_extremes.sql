SELECT CAST(year(date) AS INTEGER) AS year, station, max(value) AS max_value, min(value) AS min_value
FROM temperature_obs WHERE value IS NOT NULL AND date BETWEEN DATE '1950-01-01' AND DATE '2014-12-31'
GROUP BY 1, 2
