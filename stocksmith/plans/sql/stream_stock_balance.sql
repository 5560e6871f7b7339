SELECT product_id, count(*) AS movements, CAST(coalesce(sum(change_quantity), 0) AS BIGINT) AS net_change
FROM stock_entries WHERE product_id IS NOT NULL GROUP BY product_id
