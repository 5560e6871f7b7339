WITH se AS (SELECT entry_id, product_id, change_quantity, change_type, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS entry_date FROM stock_entries)
SELECT entry_date, product_id, CAST(coalesce(sum(abs(change_quantity)), 0) AS BIGINT) AS units, count(*) AS sales
FROM se WHERE lower(strip_accents(change_type)) = 'sale' AND entry_date IS NOT NULL AND product_id IS NOT NULL
GROUP BY entry_date, product_id
