SELECT r.seq,
  CASE
    WHEN r.product_id IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id) THEN 'unknown_product'
    WHEN r.reorder_quantity IS NULL OR r.reorder_quantity < 1 THEN 'bad_quantity'
  END AS reject_reason
FROM reorder_requests r
