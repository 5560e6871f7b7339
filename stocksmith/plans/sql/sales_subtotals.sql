WITH labels AS (SELECT lower(strip_accents(category)) AS key, min(category) AS label FROM products WHERE category IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT p.supplier_id, label AS category, CAST(date_trunc('quarter', CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END) AS DATE) AS quarter, abs(CAST(change_quantity AS BIGINT)) AS units, price
  FROM stock_entries e JOIN products p ON p.product_id = e.product_id LEFT JOIN labels ON key = lower(strip_accents(category))
  WHERE lower(strip_accents(change_type)) = 'sale'
)
SELECT supplier_id, category, quarter, grouping(supplier_id) = 1 AS all_suppliers, grouping(category) = 1 AS all_categories, grouping(quarter) = 1 AS all_quarters,
       CAST(coalesce(sum(units), 0) AS BIGINT) AS units,
       CAST(coalesce(round(sum(units * CAST(price AS DECIMAL(18, 8))), 2), 0) AS DOUBLE) AS value
FROM pairs WHERE quarter IS NOT NULL GROUP BY CUBE (supplier_id, category, quarter)
