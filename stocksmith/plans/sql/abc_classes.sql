WITH se AS (SELECT entry_id, product_id, change_quantity, change_type, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS entry_date FROM stock_entries),
sold AS (
  SELECT p.product_id,
         round(sum(CAST(abs(CAST(se.change_quantity AS BIGINT)) AS DECIMAL(18,0)) * CAST(p.price AS DECIMAL(18,6))), 2) AS value
  FROM se JOIN products p ON p.product_id = se.product_id
  WHERE lower(strip_accents(se.change_type)) = 'sale' AND se.entry_date >= (SELECT CAST(max(entry_date) - INTERVAL 3 MONTH AS DATE) FROM se)
  GROUP BY p.product_id
),
valued AS (
  SELECT product_id, coalesce(value, 0) AS value
  FROM (SELECT DISTINCT product_id FROM products WHERE product_id IS NOT NULL) LEFT JOIN sold USING (product_id)
),
placed AS (
  SELECT product_id, value, sum(greatest(value, 0)) OVER () AS total,
         coalesce(sum(greatest(value, 0)) OVER (ORDER BY value DESC, product_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
  FROM valued
)
SELECT product_id, CAST(value AS DOUBLE) AS value,
       CASE WHEN value <= 0 THEN 'C' WHEN before * 100 < total * 80 THEN 'A' WHEN before * 100 < total * 95 THEN 'B' ELSE 'C' END AS class
FROM placed
