SELECT p.supplier_id,
       coalesce(p.supplier_id IN (SELECT supplier_id FROM suppliers WHERE supplier_id IS NOT NULL), false) AS known,
       count(*) AS products, CAST(coalesce(sum(p.stock_quantity), 0) AS BIGINT) AS units,
       count(*) FILTER (WHERE p.stock_quantity < p.reorder_level) AS below_level
FROM products p GROUP BY p.supplier_id
