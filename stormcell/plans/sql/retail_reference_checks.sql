WITH refs AS (
  SELECT 'employee.manager -> employee.id' AS reference, count(*) AS n_rows,
         count(*) FILTER (WHERE x.manager IS NULL) AS n_null,
         count(*) FILTER (WHERE x.manager IS NOT NULL AND x.manager NOT IN (SELECT id FROM employee WHERE id IS NOT NULL)) AS n_orphan,
         count(DISTINCT x.manager) FILTER (WHERE x.manager IS NOT NULL AND x.manager NOT IN (SELECT id FROM employee WHERE id IS NOT NULL)) AS n_orphan_values
  FROM employee x
  UNION ALL
  SELECT 'dept.manager -> employee.id' AS reference, count(*) AS n_rows,
         count(*) FILTER (WHERE x.manager IS NULL) AS n_null,
         count(*) FILTER (WHERE x.manager IS NOT NULL AND x.manager NOT IN (SELECT id FROM employee WHERE id IS NOT NULL)) AS n_orphan,
         count(DISTINCT x.manager) FILTER (WHERE x.manager IS NOT NULL AND x.manager NOT IN (SELECT id FROM employee WHERE id IS NOT NULL)) AS n_orphan_values
  FROM dept x
  UNION ALL
  SELECT 'stock_item.dept -> dept.id' AS reference, count(*) AS n_rows,
         count(*) FILTER (WHERE x.dept IS NULL) AS n_null,
         count(*) FILTER (WHERE x.dept IS NOT NULL AND x.dept NOT IN (SELECT id FROM dept WHERE id IS NOT NULL)) AS n_orphan,
         count(DISTINCT x.dept) FILTER (WHERE x.dept IS NOT NULL AND x.dept NOT IN (SELECT id FROM dept WHERE id IS NOT NULL)) AS n_orphan_values
  FROM stock_item x
  UNION ALL
  SELECT 'stock_item.supplier -> provider.id' AS reference, count(*) AS n_rows,
         count(*) FILTER (WHERE x.supplier IS NULL) AS n_null,
         count(*) FILTER (WHERE x.supplier IS NOT NULL AND x.supplier NOT IN (SELECT id FROM provider WHERE id IS NOT NULL)) AS n_orphan,
         count(DISTINCT x.supplier) FILTER (WHERE x.supplier IS NOT NULL AND x.supplier NOT IN (SELECT id FROM provider WHERE id IS NOT NULL)) AS n_orphan_values
  FROM stock_item x
  UNION ALL
  SELECT 'provider.city -> city.id' AS reference, count(*) AS n_rows,
         count(*) FILTER (WHERE x.city IS NULL) AS n_null,
         count(*) FILTER (WHERE x.city IS NOT NULL AND x.city NOT IN (SELECT id FROM city WHERE id IS NOT NULL)) AS n_orphan,
         count(DISTINCT x.city) FILTER (WHERE x.city IS NOT NULL AND x.city NOT IN (SELECT id FROM city WHERE id IS NOT NULL)) AS n_orphan_values
  FROM provider x
  UNION ALL
  SELECT 'supply.supplier -> provider.id' AS reference, count(*) AS n_rows,
         count(*) FILTER (WHERE x.supplier IS NULL) AS n_null,
         count(*) FILTER (WHERE x.supplier IS NOT NULL AND x.supplier NOT IN (SELECT id FROM provider WHERE id IS NOT NULL)) AS n_orphan,
         count(DISTINCT x.supplier) FILTER (WHERE x.supplier IS NOT NULL AND x.supplier NOT IN (SELECT id FROM provider WHERE id IS NOT NULL)) AS n_orphan_values
  FROM supply x
  UNION ALL
  SELECT 'supply.part -> parts.id' AS reference, count(*) AS n_rows,
         count(*) FILTER (WHERE x.part IS NULL) AS n_null,
         count(*) FILTER (WHERE x.part IS NOT NULL AND x.part NOT IN (SELECT id FROM parts WHERE id IS NOT NULL)) AS n_orphan,
         count(DISTINCT x.part) FILTER (WHERE x.part IS NOT NULL AND x.part NOT IN (SELECT id FROM parts WHERE id IS NOT NULL)) AS n_orphan_values
  FROM supply x
)
SELECT reference, n_rows, n_null, n_orphan, n_orphan_values FROM refs
