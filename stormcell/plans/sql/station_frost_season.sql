WITH d AS (
  SELECT station, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
         min(value) AS min_value
  FROM temperature_obs WHERE value IS NOT NULL AND date BETWEEN DATE '1960-01-01' AND DATE '2014-12-31'
  GROUP BY station, date
), s AS (
  SELECT station, year,
         max(CASE WHEN min_value < 0 AND month <= 6 THEN date END) AS last_spring_frost,
         min(CASE WHEN min_value < 0 AND month >= 7 THEN date END) AS first_autumn_frost
  FROM d GROUP BY station, year
)
SELECT station, year, last_spring_frost, first_autumn_frost,
       CAST(date_diff('day', last_spring_frost, first_autumn_frost) - 1 AS INTEGER) AS frost_free_days
FROM s
