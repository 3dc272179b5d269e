SELECT station, date, time, count(*) AS n, count(DISTINCT value) AS n_values,
       min(loaded_at) AS first_loaded, max(loaded_at) AS last_loaded
FROM temperature_obs WHERE time IS NOT NULL
GROUP BY station, date, time HAVING count(*) > 1
