SELECT avg(weight) AS avg_weight FROM parts WHERE lower(trim(color)) = 'black'
