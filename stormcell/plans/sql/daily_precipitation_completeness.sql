SELECT station, date, count(DISTINCT CAST(split_part(time, ':', 1) AS INTEGER)) AS n_hours,
       count(DISTINCT CAST(split_part(time, ':', 1) AS INTEGER)) = 24 AS complete,
       sum(round(value * 10)) / 10.0 AS total
FROM precipitation_obs WHERE value IS NOT NULL
GROUP BY station, date
