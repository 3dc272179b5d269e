SELECT supplier, count(*) AS n FROM stock_item
WHERE supplier IS NOT NULL AND supplier NOT IN (SELECT id FROM provider WHERE id IS NOT NULL)
GROUP BY supplier
