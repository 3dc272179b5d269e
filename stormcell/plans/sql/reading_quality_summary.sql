WITH t AS (
  SELECT station, count(*) AS n_rows, count(*) FILTER (WHERE value IS NULL) AS n_null_value,
         count(*) FILTER (WHERE epoch(loaded_at) - date_diff('day', DATE '1970-01-01', date) * 86400.0 > 30 * 86400)
           AS n_late
  FROM temperature_obs GROUP BY station
), dr AS (
  SELECT station, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM temperature_obs) GROUP BY station
), op AS (
  SELECT t.station, count(*) FILTER (WHERE t.date < CAST(w.readings_from AS DATE)
                                        OR (w.readings_to IS NOT NULL AND t.date > CAST(w.readings_to AS DATE))) AS n_out
  FROM temperature_obs t JOIN weather_stations w USING (station) GROUP BY t.station
)
SELECT t.station, t.n_rows, t.n_null_value, t.n_rows - dr.n_distinct AS n_repeats,
       op.station IS NOT NULL AS registered, op.n_out AS n_outside_period, t.n_late
FROM t JOIN dr USING (station) LEFT JOIN op USING (station)
