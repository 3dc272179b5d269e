SELECT id, name FROM city WHERE id IN (SELECT city FROM provider WHERE city IS NOT NULL)
