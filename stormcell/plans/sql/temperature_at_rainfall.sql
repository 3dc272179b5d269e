WITH p AS (SELECT station, date, time, value FROM precipitation_obs WHERE time IS NOT NULL QUALIFY row_number() OVER (PARTITION BY station, date, time ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1),
t AS (SELECT station, date, time, value FROM temperature_obs WHERE time IS NOT NULL QUALIFY row_number() OVER (PARTITION BY station, date, time ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1),
rain AS (SELECT *, date + time::TIME AS moment FROM p WHERE value IS NOT NULL),
warmth AS (SELECT *, date + time::TIME AS moment FROM t WHERE value IS NOT NULL)
SELECT r.station, r.date, r.time, r.value AS precipitation, w.value AS temperature, w.date AS temperature_date, w.time AS temperature_time
FROM rain r ASOF LEFT JOIN warmth w ON r.station = w.station AND r.moment >= w.moment
