SELECT 'suppliers' AS table_name, supplier_id AS id, count(*) AS versions FROM (SELECT DISTINCT * FROM suppliers) WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) >= 2
 UNION ALL 
SELECT 'products' AS table_name, product_id AS id, count(*) AS versions FROM (SELECT DISTINCT * FROM products) WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
 UNION ALL 
SELECT 'reorders' AS table_name, reorder_id AS id, count(*) AS versions FROM (SELECT DISTINCT * FROM reorders) WHERE reorder_id IS NOT NULL GROUP BY reorder_id HAVING count(*) >= 2
 UNION ALL 
SELECT 'shipments' AS table_name, shipment_id AS id, count(*) AS versions FROM (SELECT DISTINCT * FROM shipments) WHERE shipment_id IS NOT NULL GROUP BY shipment_id HAVING count(*) >= 2
 UNION ALL 
SELECT 'stock_entries' AS table_name, entry_id AS id, count(*) AS versions FROM (SELECT DISTINCT * FROM stock_entries) WHERE entry_id IS NOT NULL GROUP BY entry_id HAVING count(*) >= 2
