SELECT p.name AS supplier, CAST(sum(s.quan * pt.weight) AS BIGINT) AS weight_total
FROM supply s
JOIN provider p ON s.supplier = p.id
JOIN city c ON p.city = c.id
JOIN parts pt ON s.part = pt.id
WHERE lower(trim(c.state)) = 'mass'
GROUP BY p.name
