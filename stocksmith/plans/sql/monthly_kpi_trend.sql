WITH se AS (SELECT entry_id, product_id, change_quantity, change_type, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS entry_date FROM stock_entries),
bounds AS (SELECT date_trunc('month', min(entry_date)) AS lo, date_trunc('month', max(entry_date)) AS hi FROM se),
ends AS (
  SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS month_end
  FROM bounds, range(bounds.lo, bounds.hi + INTERVAL 1 DAY, INTERVAL 1 MONTH) r(m)
),
pairs AS (
  SELECT se.entry_date AS d, lower(strip_accents(se.change_type)) AS t,
         (CAST(abs(CAST(se.change_quantity AS BIGINT)) AS DECIMAL(18,0)) * CAST(p.price AS DECIMAL(18,6))) AS v
  FROM se JOIN products p ON p.product_id = se.product_id
  WHERE lower(strip_accents(se.change_type)) IN ('sale', 'restock')
)
SELECT e.month_end,
       coalesce(CAST(round(sum(CASE WHEN t = 'sale' THEN v END), 2) AS DOUBLE), 0.0) AS sales_value,
       coalesce(CAST(round(sum(CASE WHEN t = 'restock' THEN v END), 2) AS DOUBLE), 0.0) AS restock_value
FROM ends e LEFT JOIN pairs ON pairs.d BETWEEN CAST(e.month_end - INTERVAL 3 MONTH AS DATE) AND e.month_end
GROUP BY e.month_end
