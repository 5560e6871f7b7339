WITH se AS (SELECT entry_id, product_id, change_quantity, change_type, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS entry_date FROM stock_entries)
SELECT p.product_id, p.product_name, p.stock_quantity,
       CAST(round((CAST(p.stock_quantity AS DECIMAL(18,0)) * CAST(p.price AS DECIMAL(18,6))), 2) AS DOUBLE) AS value
FROM products p
WHERE p.stock_quantity > 0
  AND NOT EXISTS (SELECT 1 FROM se WHERE se.product_id = p.product_id AND lower(strip_accents(se.change_type)) = 'sale'
                  AND se.entry_date >= (SELECT CAST(max(entry_date) - INTERVAL 3 MONTH AS DATE) FROM se))
