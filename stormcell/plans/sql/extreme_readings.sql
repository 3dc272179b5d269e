SELECT CAST(rank AS INTEGER) AS rank, year, value, station FROM (
  SELECT row_number() OVER (ORDER BY value DESC, year, station, date, time NULLS LAST) AS rank,
         year, value, station
  FROM (SELECT CAST(year(date) AS INTEGER) AS year, value, station, date, time
        FROM temperature_obs WHERE value IS NOT NULL)
) WHERE rank <= 10
