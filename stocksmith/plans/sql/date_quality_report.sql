SELECT 'reorders' AS table_name, 'reorder_date' AS column_name, reorder_date AS value, count(*) AS rows FROM reorders WHERE reorder_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(reorder_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(reorder_date), '0000') THEN CAST(try_strptime(trim(reorder_date), '%Y-%m-%d') AS DATE) END) IS NULL GROUP BY reorder_date
 UNION ALL 
SELECT 'shipments' AS table_name, 'shipment_date' AS column_name, shipment_date AS value, count(*) AS rows FROM shipments WHERE shipment_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(shipment_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(shipment_date), '0000') THEN CAST(try_strptime(trim(shipment_date), '%Y-%m-%d') AS DATE) END) IS NULL GROUP BY shipment_date
 UNION ALL 
SELECT 'stock_entries' AS table_name, 'entry_date' AS column_name, entry_date AS value, count(*) AS rows FROM stock_entries WHERE entry_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END) IS NULL GROUP BY entry_date
