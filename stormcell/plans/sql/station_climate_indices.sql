WITH t AS (SELECT station, date, time, value FROM hourly_temperature WHERE time IS NOT NULL QUALIFY row_number() OVER (PARTITION BY station, date, time ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1),
p AS (SELECT station, date, time, value FROM hourly_precipitation WHERE time IS NOT NULL QUALIFY row_number() OVER (PARTITION BY station, date, time ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1),
td AS (SELECT station, date, min(value) AS lo, max(value) AS hi FROM t WHERE value IS NOT NULL GROUP BY ALL),
pd AS (SELECT station, date, sum(round(value * 10)) AS total FROM p WHERE value IS NOT NULL GROUP BY ALL),
ty AS (SELECT station, year(date)::INT AS year, count(*) AS n_temp_days, count(*) FILTER (lo < 0) AS frost_days, count(*) FILTER (hi < 0) AS ice_days,
              count(*) FILTER (hi > 25) AS summer_days, count(*) FILTER (lo > 20) AS tropical_nights FROM td GROUP BY ALL),
py AS (SELECT station, year(date)::INT AS year, count(*) AS n_rain_days, count(*) FILTER (total >= 10) AS wet_days,
              count(*) FILTER (total >= 100) AS heavy_rain_days FROM pd GROUP BY ALL)
SELECT * FROM ty FULL JOIN py USING (station, year)
