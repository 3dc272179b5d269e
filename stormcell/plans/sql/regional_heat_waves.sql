WITH tops AS (SELECT station, date, round(max(value) * 10) AS top FROM hourly_temperature
              WHERE value IS NOT NULL AND station IN (SELECT station FROM regional_stations) GROUP BY station, date),
hot AS (SELECT date, sum(top) / count(*) / 10 AS mean FROM tops GROUP BY date HAVING sum(top) > 250 * count(*)),
starts AS (SELECT date FROM hot WHERE date - 1 NOT IN (SELECT date FROM hot)),
runs AS (SELECT (SELECT max(s.date) FROM starts s WHERE s.date <= hot.date) AS start_date, mean FROM hot)
SELECT start_date, count(*) AS n_days, max(mean) AS peak FROM runs GROUP BY start_date HAVING count(*) >= 3
