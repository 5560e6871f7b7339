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
