WITH RECURSIVE received AS (
  SELECT supplier_id, product_id, list(DISTINCT day) AS days
  FROM (
    SELECT supplier_id, product_id, CASE WHEN regexp_full_match(trim(shipment_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(shipment_date), '0000') THEN CAST(try_strptime(trim(shipment_date), '%Y-%m-%d') AS DATE) END AS day
    FROM shipments
  )
  WHERE supplier_id IS NOT NULL AND product_id IS NOT NULL AND day IS NOT NULL
  GROUP BY ALL HAVING len(days) >= 5
),
frequent AS (
  SELECT supplier_id, [product_id] AS products, days FROM received
  UNION ALL
  SELECT f.supplier_id, list_append(f.products, r.product_id), list_intersect(f.days, r.days)
  FROM frequent f JOIN received r ON r.supplier_id = f.supplier_id AND r.product_id > f.products[-1]
  WHERE len(list_intersect(f.days, r.days)) >= 5
)
SELECT supplier_id, products, CAST(len(days) AS BIGINT) AS deliveries
FROM frequent f
WHERE len(products) > 1 AND NOT EXISTS (
  SELECT 1 FROM frequent g
  WHERE g.supplier_id = f.supplier_id AND len(g.products) = len(f.products) + 1 AND list_has_all(g.products, f.products)
)
