WITH sh AS (SELECT shipment_id, product_id, supplier_id, quantity_received, CASE WHEN regexp_full_match(trim(shipment_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(shipment_date), '0000') THEN CAST(try_strptime(trim(shipment_date), '%Y-%m-%d') AS DATE) END AS shipment_date FROM shipments)
SELECT sh.shipment_id, sh.product_id, sh.supplier_id AS shipment_supplier_id, p.supplier_id AS product_supplier_id, sh.shipment_date
FROM sh JOIN products p ON p.product_id = sh.product_id
WHERE sh.supplier_id IS NOT NULL AND p.supplier_id IS NOT NULL AND sh.supplier_id <> p.supplier_id
