WITH v AS (
  SELECT r.seq,
    CASE
      WHEN r.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id) THEN 'unknown_product'
      WHEN r.reorder_quantity IS NULL OR r.reorder_quantity < 1 THEN 'bad_quantity'
    END AS reject_reason
  FROM reorder_requests r
),
k AS (SELECT seq, row_number() OVER (ORDER BY seq) AS k FROM v WHERE reject_reason IS NULL)
SELECT v.seq, v.reject_reason, CAST(k.k + (SELECT coalesce(max(reorder_id), 0) FROM reorders) AS BIGINT) AS reorder_id
FROM v LEFT JOIN k ON k.seq = v.seq
