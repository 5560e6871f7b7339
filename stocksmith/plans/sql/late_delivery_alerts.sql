WITH ordered AS (
  SELECT reorder_id, product_id, reorder_quantity, CASE WHEN regexp_full_match(trim(reorder_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(reorder_date), '0000') THEN CAST(try_strptime(trim(reorder_date), '%Y-%m-%d') AS DATE) END AS reorder_date
  FROM reorders WHERE lower(strip_accents(status)) IN ('pending', 'ordered') AND product_id IS NOT NULL
),
delivered AS (SELECT DISTINCT product_id, CASE WHEN regexp_full_match(trim(shipment_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(shipment_date), '0000') THEN CAST(try_strptime(trim(shipment_date), '%Y-%m-%d') AS DATE) END AS day FROM shipments)
SELECT reorder_id, product_id, reorder_quantity, reorder_date, reorder_date + 30 AS due_date FROM ordered o
WHERE reorder_date + 30 < DATE '2026-01-02'
  AND NOT EXISTS (SELECT 1 FROM delivered d WHERE d.product_id = o.product_id AND d.day BETWEEN o.reorder_date AND o.reorder_date + 30)
