WITH d AS (
  SELECT DISTINCT station, exp(-pow(2 * 6367 * asin(sqrt(least(1.0, pow(sin(radians(58.4274 - latitude) / 2), 2)
        + cos(radians(latitude)) * cos(radians(58.4274)) * pow(sin(radians(14.826 - longitude) / 2), 2)))) / 100.0, 2)) AS k_distance
  FROM weather_stations WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), h AS (
  SELECT t.station, t.date, t.time, t.value, d.k_distance,
         exp(-pow(date_diff('day', t.date, DATE '2013-07-04') / 3.0, 2)) AS k_day,
         (CAST(split_part(time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(time, ':', 2) AS INTEGER) * 60 + CAST(split_part(time, ':', 3) AS INTEGER)) AS secs
  FROM temperature_obs t JOIN d USING (station)
  WHERE t.date < DATE '2013-07-04' AND t.value IS NOT NULL AND t.time IS NOT NULL
), targets AS (
  SELECT * FROM (VALUES ('04:00:00', 4), ('06:00:00', 6), ('08:00:00', 8), ('10:00:00', 10),
    ('12:00:00', 12), ('14:00:00', 14), ('16:00:00', 16), ('18:00:00', 18), ('20:00:00', 20),
    ('22:00:00', 22), ('00:00:00', 0)) v(time, hour)
), p AS (
  SELECT tg.time, h.value, h.k_distance, h.k_day,
         (((tg.hour * 3600 - h.secs) % 86400 + 86400) % 86400) / 3600.0 AS f
  FROM targets tg LEFT JOIN h ON TRUE
), w AS (
  SELECT time, value, k_distance * k_day * k_hour AS w FROM (SELECT *, exp(-pow(least(f, 24 - f) / 2.0, 2)) AS k_hour FROM p)
)
SELECT time, CASE WHEN sum(w) <> 0 THEN sum(w * value) / sum(w) END AS prediction
FROM w GROUP BY time
