WITH se AS (SELECT entry_id, product_id, change_quantity, change_type, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS entry_date FROM stock_entries)
SELECT CAST(date_trunc('month', se.entry_date) AS DATE) AS month,
       min(p.category) AS category,
       CAST(coalesce(sum(abs(CAST(se.change_quantity AS BIGINT))), 0) AS BIGINT) AS units,
       coalesce(CAST(round(sum((CAST(abs(CAST(se.change_quantity AS BIGINT)) AS DECIMAL(18,0)) * CAST(p.price AS DECIMAL(18,6)))), 2) AS DOUBLE), 0.0) AS value
FROM se JOIN products p ON p.product_id = se.product_id
WHERE lower(strip_accents(se.change_type)) = 'sale' AND se.entry_date IS NOT NULL
GROUP BY 1, lower(strip_accents(p.category))
