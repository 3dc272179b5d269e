WITH now AS (SELECT * FROM hourly_precipitation WHERE time IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY station, date, time ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1),
rain AS (SELECT station, date, date + time::TIME AS moment, right(time, 5) AS past, round(value * 10)::BIGINT AS t FROM now WHERE value IS NOT NULL),
spans AS (SELECT station, year(date)::INT AS year, hours, lag(moment, hours - 1) OVER w AS first, moment,
                 sum(t) OVER w - coalesce(lag(total, hours) OVER w, 0) AS t
          FROM (SELECT *, sum(t) OVER (PARTITION BY station, past ORDER BY moment) AS total FROM rain)
          CROSS JOIN (SELECT unnest([1, 3, 6, 12, 24]) AS hours) WINDOW w AS (PARTITION BY station, past, hours ORDER BY moment))
SELECT station, year, hours, max(t) / 10 AS max_total FROM spans WHERE first = moment - to_hours(hours - 1) GROUP BY ALL
