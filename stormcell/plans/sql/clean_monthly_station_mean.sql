WITH cur AS (
  SELECT station, date, value FROM (
    SELECT *, row_number() OVER (PARTITION BY station, date, time
                                 ORDER BY loaded_at DESC, value DESC NULLS LAST, quality DESC NULLS LAST) AS rn
    FROM temperature_obs
    WHERE time IS NOT NULL AND date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
  ) WHERE rn = 1
), ok AS (
  SELECT cur.* FROM cur JOIN weather_stations w USING (station)
  WHERE cur.date >= CAST(w.readings_from AS DATE)
    AND (w.readings_to IS NULL OR cur.date <= CAST(w.readings_to AS DATE))
), d AS (
  SELECT station, date, (min(value) + max(value)) / 2 AS mid FROM ok WHERE value IS NOT NULL GROUP BY station, date
)
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, station, avg(mid) AS mean
FROM d GROUP BY 1, 2, 3
