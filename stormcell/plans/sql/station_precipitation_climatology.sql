WITH p AS (SELECT station, date, time, value FROM hourly_precipitation
           WHERE time IS NOT NULL AND year(date) BETWEEN 1993 AND 2016 QUALIFY row_number() OVER (PARTITION BY station, date, time ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1),
days AS (SELECT station, date, sum(round(value * 10)) AS t FROM p WHERE value IS NOT NULL GROUP BY ALL HAVING count(DISTINCT time[1:2]) = 24),
months AS (SELECT station, year(date) AS year, month(date)::INT AS month, sum(t) AS t, count(*) AS n FROM days GROUP BY ALL)
SELECT station, month, avg(t) / 10 AS normal, count(*) AS n_years, sum(n)::BIGINT AS n_days FROM months GROUP BY ALL
