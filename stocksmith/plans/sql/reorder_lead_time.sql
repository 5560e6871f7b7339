WITH ro AS (SELECT reorder_id, product_id, reorder_quantity, CASE WHEN regexp_full_match(trim(reorder_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(reorder_date), '0000') THEN CAST(try_strptime(trim(reorder_date), '%Y-%m-%d') AS DATE) END AS reorder_date, status FROM reorders), sh AS (SELECT shipment_id, product_id, supplier_id, quantity_received, CASE WHEN regexp_full_match(trim(shipment_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(shipment_date), '0000') THEN CAST(try_strptime(trim(shipment_date), '%Y-%m-%d') AS DATE) END AS shipment_date FROM shipments),
recv AS (
  SELECT * FROM ro
  WHERE lower(strip_accents(status)) = 'received' AND product_id IS NOT NULL AND reorder_date IS NOT NULL
),
days AS (
  SELECT product_id, shipment_date AS day, min(supplier_id) AS sup FROM sh
  WHERE product_id IS NOT NULL AND shipment_date IS NOT NULL GROUP BY product_id, shipment_date
),
matched AS (
  SELECT r.reorder_id, r.product_id, r.reorder_date, r.reorder_quantity,
         (SELECT min(d.day) FROM days d WHERE d.product_id = r.product_id AND d.day >= r.reorder_date) AS received_date
  FROM recv r
),
lead AS (
  SELECT m.reorder_id, m.product_id, m.reorder_date, m.received_date, d.sup AS supplier_id, m.reorder_quantity,
         CAST(m.received_date - m.reorder_date AS INTEGER) AS lead_days
  FROM matched m LEFT JOIN days d ON d.product_id = m.product_id AND d.day = m.received_date
)
SELECT * FROM lead
