WITH l AS (SELECT product_id, sum(change_quantity) AS s FROM stock_entries GROUP BY product_id)
SELECT p.product_id, p.stock_quantity, CAST(coalesce(l.s, 0) AS BIGINT) AS ledger_stock,
       CAST(p.stock_quantity - coalesce(l.s, 0) AS BIGINT) AS difference
FROM products p LEFT JOIN l ON l.product_id = p.product_id
WHERE p.product_id IS NOT NULL
