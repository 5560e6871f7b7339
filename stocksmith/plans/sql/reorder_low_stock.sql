WITH short AS (
  SELECT product_id, max(CAST(reorder_level AS BIGINT) - stock_quantity) AS reorder_quantity
  FROM products p
  WHERE stock_quantity < reorder_level AND product_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM reorders r WHERE r.product_id = p.product_id
                    AND lower(strip_accents(r.status)) IN ('pending', 'ordered'))
  GROUP BY product_id
)
SELECT product_id,
       CAST(row_number() OVER (ORDER BY product_id) + (SELECT coalesce(max(reorder_id), 0) FROM reorders) AS BIGINT) AS reorder_id,
       reorder_quantity
FROM short
