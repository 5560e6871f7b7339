WITH ro AS (SELECT reorder_id, product_id, reorder_quantity, CASE WHEN regexp_full_match(trim(reorder_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(reorder_date), '0000') THEN CAST(try_strptime(trim(reorder_date), '%Y-%m-%d') AS DATE) END AS reorder_date, status FROM reorders)
SELECT reorder_id, product_id, status, reorder_date,
       CAST(DATE '2026-01-02' - reorder_date AS INTEGER) AS age_days,
       (SELECT min(p.product_name) FROM products p WHERE p.product_id = ro.product_id) AS product_name
FROM ro WHERE lower(strip_accents(status)) IN ('pending', 'ordered')
