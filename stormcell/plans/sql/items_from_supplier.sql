SELECT id, name FROM stock_item
WHERE supplier IN (SELECT id FROM provider
                   WHERE lower(trim(name)) = (SELECT lower(trim(name)) FROM provider
                                              WHERE id = (SELECT min(id) FROM provider)))
