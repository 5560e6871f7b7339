SELECT 'suppliers' AS table_name, reason, count(*) AS rows FROM (SELECT CASE WHEN supplier_id IS NULL THEN 'null_id' END AS reason FROM suppliers) WHERE reason IS NOT NULL GROUP BY reason
 UNION ALL 
SELECT 'products' AS table_name, reason, count(*) AS rows FROM (SELECT CASE WHEN product_id IS NULL THEN 'null_id' WHEN price < 0 OR stock_quantity < 0 OR reorder_level < 0 THEN 'negative_value' END AS reason FROM products) WHERE reason IS NOT NULL GROUP BY reason
 UNION ALL 
SELECT 'reorders' AS table_name, reason, count(*) AS rows FROM (SELECT CASE WHEN reorder_id IS NULL THEN 'null_id' WHEN reorder_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(reorder_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(reorder_date), '0000') THEN CAST(try_strptime(trim(reorder_date), '%Y-%m-%d') AS DATE) END) IS NULL THEN 'bad_date' WHEN reorder_quantity < 0 THEN 'negative_value' END AS reason FROM reorders) WHERE reason IS NOT NULL GROUP BY reason
 UNION ALL 
SELECT 'shipments' AS table_name, reason, count(*) AS rows FROM (SELECT CASE WHEN shipment_id IS NULL THEN 'null_id' WHEN shipment_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(shipment_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(shipment_date), '0000') THEN CAST(try_strptime(trim(shipment_date), '%Y-%m-%d') AS DATE) END) IS NULL THEN 'bad_date' WHEN quantity_received < 0 THEN 'negative_value' END AS reason FROM shipments) WHERE reason IS NOT NULL GROUP BY reason
 UNION ALL 
SELECT 'stock_entries' AS table_name, reason, count(*) AS rows FROM (SELECT CASE WHEN entry_id IS NULL THEN 'null_id' WHEN entry_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END) IS NULL THEN 'bad_date' END AS reason FROM stock_entries) WHERE reason IS NOT NULL GROUP BY reason
