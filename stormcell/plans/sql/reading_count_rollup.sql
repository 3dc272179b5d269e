SELECT 'station' AS level, station, NULL::INT AS year, NULL::INT AS month, count(*) AS n FROM temperature_obs GROUP BY station
UNION ALL SELECT 'year', NULL, year(date), NULL, count(*) FROM temperature_obs GROUP BY year(date)
UNION ALL SELECT 'month', NULL, NULL, month(date), count(*) FROM temperature_obs GROUP BY month(date)
UNION ALL SELECT 'total', NULL, NULL, NULL, count(*) FROM temperature_obs
