WITH se AS (SELECT entry_id, product_id, change_quantity, change_type, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS entry_date FROM stock_entries),
d AS (SELECT product_id, entry_date, CAST(coalesce(sum(change_quantity), 0) AS BIGINT) AS net_change
      FROM se WHERE product_id IS NOT NULL AND entry_date IS NOT NULL GROUP BY 1, 2)
SELECT product_id, entry_date, net_change,
       CAST(sum(net_change) OVER (PARTITION BY product_id ORDER BY entry_date) AS BIGINT) AS balance
FROM d
