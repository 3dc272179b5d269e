WITH l AS (
  SELECT station, CAST(year(date) AS INTEGER) AS year,
         CAST(floor(epoch(loaded_at) / 86400) AS BIGINT) - date_diff('day', DATE '1970-01-01', date) AS lag_days
  FROM temperature_obs WHERE date >= DATE '2008-01-01'
)
SELECT station, year, count(*) AS n_late, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM l WHERE lag_days > 30 GROUP BY station, year
