WITH v AS (
SELECT n.seq,
  CASE
    WHEN n.product_name IS NULL OR length(n.product_name) = 0 THEN 'empty_name'
    WHEN n.category IS NULL OR NOT EXISTS (SELECT 1 FROM products p WHERE lower(strip_accents(p.category)) = lower(strip_accents(n.category))) THEN 'unknown_category'
    WHEN n.price IS NULL OR n.stock_quantity IS NULL OR n.reorder_level IS NULL
         OR n.price < 0 OR n.stock_quantity < 0 OR n.reorder_level < 0 THEN 'negative_value'
    WHEN n.supplier_id IS NULL OR NOT EXISTS (SELECT 1 FROM suppliers s WHERE s.supplier_id = n.supplier_id) THEN 'unknown_supplier'
    WHEN length(n.product_name) > 255 OR length(n.category) > 100
         OR round(CAST(n.price AS DECIMAL(38,8)), 2) >= 100000000 THEN 'too_long'
  END AS reject_reason
FROM new_products n
),
k AS (SELECT seq, row_number() OVER (ORDER BY seq) AS k FROM v WHERE reject_reason IS NULL)
SELECT v.seq, v.reject_reason,
  CAST(k.k + (SELECT coalesce(max(product_id), 0) FROM products) AS BIGINT) AS product_id,
  CAST(k.k + (SELECT coalesce(max(shipment_id), 0) FROM shipments) AS BIGINT) AS shipment_id,
  CAST(k.k + (SELECT coalesce(max(entry_id), 0) FROM stock_entries) AS BIGINT) AS entry_id
FROM v LEFT JOIN k ON k.seq = v.seq
