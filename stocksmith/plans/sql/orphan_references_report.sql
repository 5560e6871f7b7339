SELECT 'stock_entries.product_id' AS relation, count(*) AS rows, count(*) FILTER (WHERE a.product_id IS NULL) AS null_refs, count(*) FILTER (WHERE a.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products b WHERE b.product_id = a.product_id)) AS orphans FROM stock_entries a
 UNION ALL 
SELECT 'shipments.product_id' AS relation, count(*) AS rows, count(*) FILTER (WHERE a.product_id IS NULL) AS null_refs, count(*) FILTER (WHERE a.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products b WHERE b.product_id = a.product_id)) AS orphans FROM shipments a
 UNION ALL 
SELECT 'reorders.product_id' AS relation, count(*) AS rows, count(*) FILTER (WHERE a.product_id IS NULL) AS null_refs, count(*) FILTER (WHERE a.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products b WHERE b.product_id = a.product_id)) AS orphans FROM reorders a
 UNION ALL 
SELECT 'products.supplier_id' AS relation, count(*) AS rows, count(*) FILTER (WHERE a.supplier_id IS NULL) AS null_refs, count(*) FILTER (WHERE a.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suppliers b WHERE b.supplier_id = a.supplier_id)) AS orphans FROM products a
 UNION ALL 
SELECT 'shipments.supplier_id' AS relation, count(*) AS rows, count(*) FILTER (WHERE a.supplier_id IS NULL) AS null_refs, count(*) FILTER (WHERE a.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM suppliers b WHERE b.supplier_id = a.supplier_id)) AS orphans FROM shipments a
