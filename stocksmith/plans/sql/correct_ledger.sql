WITH stock AS (
  SELECT product_id, CAST(min(stock_quantity) AS BIGINT) AS stored FROM products
  WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(DISTINCT stock_quantity) = 1
),
booked AS (SELECT product_id, sum(change_quantity) AS units FROM stock_entries GROUP BY product_id),
wrong AS (
  SELECT s.product_id, CAST(stored - coalesce(units, 0) AS BIGINT) AS change_quantity
  FROM stock s LEFT JOIN booked b ON b.product_id = s.product_id WHERE stored <> coalesce(units, 0)
)
SELECT product_id, row_number() OVER (ORDER BY product_id) + (SELECT coalesce(max(entry_id), 0) FROM stock_entries) AS entry_id, change_quantity
FROM wrong
