WITH r AS (
WITH a AS (
  SELECT c.seq, c.reorder_id,
    (SELECT count(*) FROM reorders r WHERE r.reorder_id = c.reorder_id) AS reorder_matches,
    (SELECT min(r.product_id) FROM reorders r WHERE r.reorder_id = c.reorder_id) AS pid,
    (SELECT min(r.reorder_quantity) FROM reorders r WHERE r.reorder_id = c.reorder_id) AS qty
  FROM receipts c
),
b AS (
  SELECT seq, reorder_id, reorder_matches,
         CASE WHEN reorder_matches = 1 THEN pid END AS product_id,
         CASE WHEN reorder_matches = 1 THEN qty END AS quantity
  FROM a
)
SELECT b.seq, b.reorder_id, b.reorder_matches, b.product_id, b.quantity,
  (SELECT count(*) FROM products p WHERE p.product_id = b.product_id) AS product_matches,
  CASE WHEN (SELECT count(*) FROM products p WHERE p.product_id = b.product_id) = 1
       THEN (SELECT min(p.supplier_id) FROM products p WHERE p.product_id = b.product_id) END AS supplier_id
FROM b
),
firsts AS (SELECT reorder_id, min(seq) AS fs FROM receipts WHERE reorder_id IS NOT NULL GROUP BY reorder_id),
v AS (
  SELECT r.*,
    CASE
      
      WHEN r.reorder_matches > 1 THEN 'ambiguous_reorder'
      WHEN r.product_matches > 1 THEN 'ambiguous_product'
    END AS reject_reason
  FROM r LEFT JOIN firsts f ON f.reorder_id = r.reorder_id
),
k AS (SELECT seq, row_number() OVER (ORDER BY seq) AS k FROM v WHERE reject_reason IS NULL)
SELECT v.seq, v.reorder_id, v.reject_reason,
  CASE WHEN k.k IS NOT NULL THEN v.product_id END AS product_id,
  CASE WHEN k.k IS NOT NULL THEN v.quantity END AS quantity,
  CASE WHEN k.k IS NOT NULL THEN v.supplier_id END AS supplier_id,
  CAST(k.k + (SELECT coalesce(max(shipment_id), 0) FROM shipments) AS BIGINT) AS shipment_id,
  CAST(k.k + (SELECT coalesce(max(entry_id), 0) FROM stock_entries) AS BIGINT) AS entry_id
FROM v LEFT JOIN k ON k.seq = v.seq
