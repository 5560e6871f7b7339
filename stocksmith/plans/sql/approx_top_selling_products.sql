WITH s AS (SELECT product_id FROM stock_entries WHERE lower(strip_accents(change_type)) = 'sale')
SELECT product_id, CAST(count(*) AS DOUBLE) AS approx_count FROM s WHERE product_id IS NOT NULL
GROUP BY product_id HAVING count(*) >= 0.01 * (SELECT count(*) FROM s)
