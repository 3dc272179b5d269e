WITH st AS (
  SELECT DISTINCT station, latitude, longitude FROM weather_stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), tg AS (
  SELECT DISTINCT station AS target, latitude AS t_lat, longitude AS t_lon FROM regional_stations
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), r AS (
  SELECT t.value, st.latitude, st.longitude,
         exp(-pow(date_diff('day', t.date, DATE '2013-07-04') / 3.0, 2)) AS k_day,
         (((12 * 3600 - (CAST(split_part(time, ':', 1) AS INTEGER) * 3600 + CAST(split_part(time, ':', 2) AS INTEGER) * 60 + CAST(split_part(time, ':', 3) AS INTEGER))) % 86400 + 86400) % 86400) / 3600.0 AS f
  FROM temperature_obs t JOIN st USING (station)
  WHERE t.date < DATE '2013-07-04' AND t.value IS NOT NULL AND t.time IS NOT NULL
), w AS (
  SELECT tg.target, r.value,
         exp(-pow(2 * 6367 * asin(sqrt(least(1.0, pow(sin(radians(tg.t_lat - r.latitude) / 2), 2)
           + cos(radians(r.latitude)) * cos(radians(tg.t_lat)) * pow(sin(radians(tg.t_lon - r.longitude) / 2), 2))))
           / 100.0, 2)) + r.k_day + exp(-pow(least(r.f, 24 - r.f) / 2.0, 2)) AS w
  FROM tg JOIN r ON TRUE
), s AS (
  SELECT target, sum(w * value) AS num, sum(w) AS den FROM w GROUP BY target
)
SELECT tg.target AS station, tg.t_lat AS latitude, tg.t_lon AS longitude,
       CASE WHEN s.den <> 0 THEN s.num / s.den END AS prediction
FROM tg LEFT JOIN s USING (target)
