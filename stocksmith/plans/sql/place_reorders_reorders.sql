WITH accepted AS (
  SELECT row_number() OVER (ORDER BY seq) AS k, product_id, reorder_quantity FROM reorder_requests r
  WHERE reorder_quantity >= 1 AND EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
)
SELECT reorder_id, product_id, reorder_quantity, CASE WHEN regexp_full_match(trim(reorder_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(reorder_date), '0000') THEN CAST(try_strptime(trim(reorder_date), '%Y-%m-%d') AS DATE) END AS reorder_date, status
FROM reorders
UNION ALL
SELECT CAST(k + (SELECT coalesce(max(reorder_id), 0) FROM reorders) AS BIGINT), product_id, reorder_quantity, DATE '2026-01-02', 'Ordered'
FROM accepted
