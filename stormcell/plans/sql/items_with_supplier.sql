SELECT i.id, i.name AS item, p.name AS supplier
FROM stock_item i JOIN provider p ON p.id = i.supplier
WHERE lower(trim(p.name)) = (SELECT lower(trim(name)) FROM provider WHERE id = (SELECT min(id) FROM provider))
