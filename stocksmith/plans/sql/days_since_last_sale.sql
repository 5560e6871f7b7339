WITH se AS (SELECT entry_id, product_id, change_quantity, change_type, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS entry_date FROM stock_entries),
last AS (SELECT product_id, max(entry_date) AS last_sale FROM se WHERE lower(strip_accents(change_type)) = 'sale' GROUP BY product_id)
SELECT ids.product_id, last.last_sale, CAST(DATE '2026-01-02' - last.last_sale AS INTEGER) AS days
FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL) ids
LEFT JOIN last ON last.product_id = ids.product_id
