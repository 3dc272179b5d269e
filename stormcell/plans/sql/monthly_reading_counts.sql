SELECT CAST(month(date) AS INTEGER) AS month, count(*) AS n FROM temperature_obs GROUP BY 1
