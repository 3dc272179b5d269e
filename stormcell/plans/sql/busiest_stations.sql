WITH c AS (SELECT station, count(*) AS n_rows FROM temperature_obs GROUP BY station)
SELECT CAST(rank AS INTEGER) AS rank, station, n_rows, share FROM (
  SELECT row_number() OVER (ORDER BY n_rows DESC, station) AS rank, station, n_rows,
         CAST(n_rows AS DOUBLE) / (SELECT count(*) FROM temperature_obs) AS share
  FROM c
) WHERE rank <= 20
