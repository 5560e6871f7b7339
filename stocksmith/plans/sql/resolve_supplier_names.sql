WITH firsts AS (
  SELECT supplier_id, supplier_name,
         row_number() OVER (PARTITION BY supplier_id
                            ORDER BY supplier_name IS NOT NULL, lower(strip_accents(supplier_name)), supplier_name) AS rn
  FROM suppliers WHERE supplier_id IS NOT NULL
)
SELECT n.seq, n.supplier_id, f.supplier_name
FROM new_products n LEFT JOIN firsts f ON f.supplier_id = n.supplier_id AND f.rn = 1
