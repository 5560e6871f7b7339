WITH se AS (SELECT entry_id, product_id, change_quantity, change_type, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS entry_date FROM stock_entries),
ids AS (SELECT entry_id, max(entry_date) AS m FROM se WHERE entry_id IS NOT NULL AND entry_date IS NOT NULL GROUP BY entry_id),
prev AS (SELECT entry_id, max(m) OVER (ORDER BY entry_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm FROM ids)
SELECT se.entry_id, se.product_id, se.entry_date, CAST(prev.pm - se.entry_date AS INTEGER) AS lateness_days
FROM se JOIN prev ON prev.entry_id = se.entry_id
WHERE se.entry_date IS NOT NULL AND prev.pm - se.entry_date >= 1
