SELECT 'suppliers' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS null_dates FROM suppliers
 UNION ALL 
SELECT 'products' AS table_name, count(*) AS rows, CAST(0 AS BIGINT) AS bad_dates, CAST(0 AS BIGINT) AS null_dates FROM products
 UNION ALL 
SELECT 'reorders' AS table_name, count(*) AS rows, count(*) FILTER (WHERE reorder_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(reorder_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(reorder_date), '0000') THEN CAST(try_strptime(trim(reorder_date), '%Y-%m-%d') AS DATE) END) IS NULL) AS bad_dates, count(*) FILTER (WHERE reorder_date IS NULL) AS null_dates FROM reorders
 UNION ALL 
SELECT 'shipments' AS table_name, count(*) AS rows, count(*) FILTER (WHERE shipment_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(shipment_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(shipment_date), '0000') THEN CAST(try_strptime(trim(shipment_date), '%Y-%m-%d') AS DATE) END) IS NULL) AS bad_dates, count(*) FILTER (WHERE shipment_date IS NULL) AS null_dates FROM shipments
 UNION ALL 
SELECT 'stock_entries' AS table_name, count(*) AS rows, count(*) FILTER (WHERE entry_date IS NOT NULL AND (CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END) IS NULL) AS bad_dates, count(*) FILTER (WHERE entry_date IS NULL) AS null_dates FROM stock_entries
