WITH se AS (SELECT entry_id, product_id, change_quantity, change_type, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS entry_date FROM stock_entries)
SELECT product_id,
  CAST(coalesce(sum(CASE WHEN lower(strip_accents(change_type)) = 'sale' THEN abs(change_quantity) END), 0) AS BIGINT) AS sold,
  CAST(coalesce(sum(CASE WHEN lower(strip_accents(change_type)) = 'restock' THEN abs(change_quantity) END), 0) AS BIGINT) AS restocked,
  CAST(coalesce(sum(change_quantity), 0) AS BIGINT) AS net
FROM se WHERE product_id IS NOT NULL AND entry_date >= (SELECT CAST(max(entry_date) - INTERVAL 3 MONTH AS DATE) FROM se)
GROUP BY product_id
