WITH sh AS (SELECT shipment_id, product_id, supplier_id, quantity_received, CASE WHEN regexp_full_match(trim(shipment_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(shipment_date), '0000') THEN CAST(try_strptime(trim(shipment_date), '%Y-%m-%d') AS DATE) END AS shipment_date FROM shipments) SELECT * FROM sh WHERE product_id = (SELECT product_id FROM stock_entries WHERE product_id IS NOT NULL GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1)
