SELECT p.supplier_id, count(*) AS open_reorders, CAST(coalesce(sum(r.reorder_quantity), 0) AS BIGINT) AS open_quantity
FROM reorders r JOIN products p ON p.product_id = r.product_id
WHERE lower(strip_accents(r.status)) IN ('pending', 'ordered')
GROUP BY p.supplier_id
