SELECT 'suppliers' AS table_name, 'supplier_id' AS column_name, count(*) AS rows, count(*) - count(supplier_id) AS nulls, count(DISTINCT supplier_id) AS distinct_values FROM suppliers
 UNION ALL 
SELECT 'suppliers' AS table_name, 'supplier_name' AS column_name, count(*) AS rows, count(*) - count(supplier_name) AS nulls, count(DISTINCT supplier_name) AS distinct_values FROM suppliers
 UNION ALL 
SELECT 'suppliers' AS table_name, 'contact_name' AS column_name, count(*) AS rows, count(*) - count(contact_name) AS nulls, count(DISTINCT contact_name) AS distinct_values FROM suppliers
 UNION ALL 
SELECT 'suppliers' AS table_name, 'email' AS column_name, count(*) AS rows, count(*) - count(email) AS nulls, count(DISTINCT email) AS distinct_values FROM suppliers
 UNION ALL 
SELECT 'suppliers' AS table_name, 'phone' AS column_name, count(*) AS rows, count(*) - count(phone) AS nulls, count(DISTINCT phone) AS distinct_values FROM suppliers
 UNION ALL 
SELECT 'suppliers' AS table_name, 'address' AS column_name, count(*) AS rows, count(*) - count(address) AS nulls, count(DISTINCT address) AS distinct_values FROM suppliers
 UNION ALL 
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls, count(DISTINCT product_id) AS distinct_values FROM products
 UNION ALL 
SELECT 'products' AS table_name, 'product_name' AS column_name, count(*) AS rows, count(*) - count(product_name) AS nulls, count(DISTINCT product_name) AS distinct_values FROM products
 UNION ALL 
SELECT 'products' AS table_name, 'category' AS column_name, count(*) AS rows, count(*) - count(category) AS nulls, count(DISTINCT category) AS distinct_values FROM products
 UNION ALL 
SELECT 'products' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) - count(price) AS nulls, count(DISTINCT price) AS distinct_values FROM products
 UNION ALL 
SELECT 'products' AS table_name, 'stock_quantity' AS column_name, count(*) AS rows, count(*) - count(stock_quantity) AS nulls, count(DISTINCT stock_quantity) AS distinct_values FROM products
 UNION ALL 
SELECT 'products' AS table_name, 'reorder_level' AS column_name, count(*) AS rows, count(*) - count(reorder_level) AS nulls, count(DISTINCT reorder_level) AS distinct_values FROM products
 UNION ALL 
SELECT 'products' AS table_name, 'supplier_id' AS column_name, count(*) AS rows, count(*) - count(supplier_id) AS nulls, count(DISTINCT supplier_id) AS distinct_values FROM products
 UNION ALL 
SELECT 'reorders' AS table_name, 'reorder_id' AS column_name, count(*) AS rows, count(*) - count(reorder_id) AS nulls, count(DISTINCT reorder_id) AS distinct_values FROM reorders
 UNION ALL 
SELECT 'reorders' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls, count(DISTINCT product_id) AS distinct_values FROM reorders
 UNION ALL 
SELECT 'reorders' AS table_name, 'reorder_quantity' AS column_name, count(*) AS rows, count(*) - count(reorder_quantity) AS nulls, count(DISTINCT reorder_quantity) AS distinct_values FROM reorders
 UNION ALL 
SELECT 'reorders' AS table_name, 'reorder_date' AS column_name, count(*) AS rows, count(*) - count(reorder_date) AS nulls, count(DISTINCT reorder_date) AS distinct_values FROM reorders
 UNION ALL 
SELECT 'reorders' AS table_name, 'status' AS column_name, count(*) AS rows, count(*) - count(status) AS nulls, count(DISTINCT status) AS distinct_values FROM reorders
 UNION ALL 
SELECT 'shipments' AS table_name, 'shipment_id' AS column_name, count(*) AS rows, count(*) - count(shipment_id) AS nulls, count(DISTINCT shipment_id) AS distinct_values FROM shipments
 UNION ALL 
SELECT 'shipments' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls, count(DISTINCT product_id) AS distinct_values FROM shipments
 UNION ALL 
SELECT 'shipments' AS table_name, 'supplier_id' AS column_name, count(*) AS rows, count(*) - count(supplier_id) AS nulls, count(DISTINCT supplier_id) AS distinct_values FROM shipments
 UNION ALL 
SELECT 'shipments' AS table_name, 'quantity_received' AS column_name, count(*) AS rows, count(*) - count(quantity_received) AS nulls, count(DISTINCT quantity_received) AS distinct_values FROM shipments
 UNION ALL 
SELECT 'shipments' AS table_name, 'shipment_date' AS column_name, count(*) AS rows, count(*) - count(shipment_date) AS nulls, count(DISTINCT shipment_date) AS distinct_values FROM shipments
 UNION ALL 
SELECT 'stock_entries' AS table_name, 'entry_id' AS column_name, count(*) AS rows, count(*) - count(entry_id) AS nulls, count(DISTINCT entry_id) AS distinct_values FROM stock_entries
 UNION ALL 
SELECT 'stock_entries' AS table_name, 'product_id' AS column_name, count(*) AS rows, count(*) - count(product_id) AS nulls, count(DISTINCT product_id) AS distinct_values FROM stock_entries
 UNION ALL 
SELECT 'stock_entries' AS table_name, 'change_quantity' AS column_name, count(*) AS rows, count(*) - count(change_quantity) AS nulls, count(DISTINCT change_quantity) AS distinct_values FROM stock_entries
 UNION ALL 
SELECT 'stock_entries' AS table_name, 'change_type' AS column_name, count(*) AS rows, count(*) - count(change_type) AS nulls, count(DISTINCT change_type) AS distinct_values FROM stock_entries
 UNION ALL 
SELECT 'stock_entries' AS table_name, 'entry_date' AS column_name, count(*) AS rows, count(*) - count(entry_date) AS nulls, count(DISTINCT entry_date) AS distinct_values FROM stock_entries
