WITH h AS (
  SELECT product_id, 'Stock Entry' AS record_type, CASE WHEN regexp_full_match(trim(shipment_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(shipment_date), '0000') THEN CAST(try_strptime(trim(shipment_date), '%Y-%m-%d') AS DATE) END AS record_date,
         quantity_received AS quantity, CAST(NULL AS VARCHAR) AS change_type FROM shipments
  UNION ALL
  SELECT product_id, 'Stock Entry', CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END, change_quantity, change_type FROM stock_entries
)
SELECT h.product_id, h.record_type, h.record_date, h.quantity, h.change_type, p.supplier_id
FROM h JOIN products p ON p.product_id = h.product_id
