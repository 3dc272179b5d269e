SELECT CAST(rank AS INTEGER) AS rank, id, name, color, weight, qoh FROM (
  SELECT row_number() OVER (ORDER BY weight DESC, id) AS rank, * FROM parts WHERE weight IS NOT NULL
) WHERE rank <= 4
