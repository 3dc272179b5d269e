SELECT station, date, time, value, quality, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station, date, time
                               ORDER BY loaded_at DESC, value DESC NULLS LAST, quality DESC NULLS LAST) AS rn
  FROM precipitation_obs WHERE time IS NOT NULL
) WHERE rn = 1
