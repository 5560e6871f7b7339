WITH se AS (SELECT entry_id, product_id, change_quantity, change_type, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS entry_date FROM stock_entries),
pairs AS (
  SELECT lower(strip_accents(se.change_type)) AS t, (CAST(abs(CAST(se.change_quantity AS BIGINT)) AS DECIMAL(18,0)) * CAST(p.price AS DECIMAL(18,6))) AS v
  FROM se JOIN products p ON p.product_id = se.product_id
  WHERE se.entry_date >= (SELECT CAST(max(entry_date) - INTERVAL 3 MONTH AS DATE) FROM se)
)
SELECT
  (SELECT count(*) FROM suppliers) AS total_suppliers,
  (SELECT count(*) FROM products) AS total_products,
  (SELECT count(DISTINCT lower(strip_accents(category))) FROM products) AS total_categories,
  (SELECT coalesce(CAST(round(sum(v), 2) AS DOUBLE), 0.0) FROM pairs WHERE t = 'sale') AS sales_value,
  (SELECT CAST(round(sum(v), 2) AS DOUBLE) FROM pairs WHERE t = 'restock') AS restock_value,
  (SELECT count(*) FROM products
    WHERE stock_quantity < reorder_level
      AND product_id NOT IN (SELECT product_id FROM reorders WHERE lower(strip_accents(status)) = 'pending')) AS low_stock_no_pending
