WITH se AS (SELECT entry_id, product_id, change_quantity, change_type, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS entry_date FROM stock_entries),
per AS (
  SELECT lower(strip_accents(p.category)) AS k, se.product_id, min(p.category) AS cat,
         coalesce(CAST(round(sum((CAST(abs(CAST(se.change_quantity AS BIGINT)) AS DECIMAL(18,0)) * CAST(p.price AS DECIMAL(18,6)))), 2) AS DOUBLE), 0.0) AS value
  FROM se JOIN products p ON p.product_id = se.product_id
  WHERE lower(strip_accents(se.change_type)) = 'sale' AND se.entry_date >= (SELECT CAST(max(entry_date) - INTERVAL 3 MONTH AS DATE) FROM se)
  GROUP BY 1, 2
)
SELECT min(cat) OVER (PARTITION BY k) AS category, product_id, value,
       CAST(rank() OVER (PARTITION BY k ORDER BY value DESC) AS INTEGER) AS rank
FROM per
