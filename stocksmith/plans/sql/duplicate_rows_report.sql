SELECT 'suppliers' AS table_name, count(*) FILTER (WHERE n > 1) AS repeated_groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows FROM (SELECT count(*) AS n FROM suppliers GROUP BY supplier_id, supplier_name, contact_name, email, phone, address)
 UNION ALL 
SELECT 'products' AS table_name, count(*) FILTER (WHERE n > 1) AS repeated_groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows FROM (SELECT count(*) AS n FROM products GROUP BY product_id, product_name, category, price, stock_quantity, reorder_level, supplier_id)
 UNION ALL 
SELECT 'reorders' AS table_name, count(*) FILTER (WHERE n > 1) AS repeated_groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows FROM (SELECT count(*) AS n FROM reorders GROUP BY reorder_id, product_id, reorder_quantity, reorder_date, status)
 UNION ALL 
SELECT 'shipments' AS table_name, count(*) FILTER (WHERE n > 1) AS repeated_groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows FROM (SELECT count(*) AS n FROM shipments GROUP BY shipment_id, product_id, supplier_id, quantity_received, shipment_date)
 UNION ALL 
SELECT 'stock_entries' AS table_name, count(*) FILTER (WHERE n > 1) AS repeated_groups, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS extra_rows FROM (SELECT count(*) AS n FROM stock_entries GROUP BY entry_id, product_id, change_quantity, change_type, entry_date)
