WITH se AS (SELECT entry_id, product_id, change_quantity, change_type, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS entry_date FROM stock_entries),
win AS (SELECT max(entry_date) AS anchor, CAST(max(entry_date) - INTERVAL 3 MONTH AS DATE) AS start FROM se),
sold AS (
  SELECT se.product_id, sum(abs(CAST(se.change_quantity AS BIGINT))) AS u
  FROM se, win
  WHERE lower(strip_accents(se.change_type)) = 'sale' AND se.entry_date >= win.start AND se.product_id IS NOT NULL
  GROUP BY se.product_id
)
SELECT p.product_id, p.product_name, p.stock_quantity,
       CAST(coalesce(sold.u, 0) AS BIGINT) AS units_sold,
       CAST(round(CAST(coalesce(sold.u, 0) AS DECIMAL(20,0)) / CAST(win.anchor - win.start + 1 AS DECIMAL(20,0)), 4) AS DOUBLE) AS daily_rate,
       CASE WHEN coalesce(sold.u, 0) > 0
            THEN CAST(round(CAST(p.stock_quantity AS DECIMAL(20,0)) * CAST(win.anchor - win.start + 1 AS DECIMAL(20,0))
                            / CAST(sold.u AS DECIMAL(20,0)), 1) AS DOUBLE) END AS cover_days
FROM products p LEFT JOIN sold ON sold.product_id = p.product_id, win
WHERE p.product_id IS NOT NULL
