SELECT supplier, part, count(*) AS n FROM supply
GROUP BY supplier, part
HAVING count(*) > 1 OR supplier IS NULL OR part IS NULL
