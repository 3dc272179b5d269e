WITH places AS (SELECT station, radians(latitude) AS lat, radians(longitude) AS lon FROM weather_stations
                WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (SELECT a.station, b.station AS neighbour FROM places a JOIN places b ON a.station <> b.station
          WHERE 2 * 6367 * asin(sqrt(least(1, pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2)))) <= 100),
days AS (SELECT station, date, round(max(value) * 10) + round(min(value) * 10) AS t FROM temperature_obs WHERE value IS NOT NULL GROUP BY station, date),
met AS (SELECT d.station, d.date, d.t, count(*) AS n, median(o.t) AS m
        FROM days d JOIN pairs p ON p.station = d.station JOIN days o ON o.station = p.neighbour AND o.date = d.date GROUP BY ALL)
SELECT station, date, t / 20 AS midrange, n AS n_neighbours, m / 20 AS neighbour_median, (t - m) / 20 AS difference, abs(t - m) > 200 AS suspect
FROM met WHERE n >= 3
