WITH received AS (
  SELECT product_id, CASE WHEN regexp_full_match(trim(shipment_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(shipment_date), '0000') THEN CAST(try_strptime(trim(shipment_date), '%Y-%m-%d') AS DATE) END AS day, sum(quantity_received) AS units
  FROM shipments WHERE quantity_received > 0 GROUP BY ALL HAVING day IS NOT NULL
),
stock AS (
  SELECT row_number() OVER () AS row, product_id, stock_quantity FROM products WHERE product_id IS NOT NULL AND stock_quantity > 0
),
filled AS (
  SELECT row, s.product_id, stock_quantity, day, units,
         coalesce(sum(units) OVER (PARTITION BY row ORDER BY day DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later
  FROM stock s JOIN received r ON r.product_id = s.product_id
),
taken AS (SELECT row, product_id, day, least(units, stock_quantity - later) AS units FROM filled WHERE stock_quantity > later)
SELECT product_id, day AS received_date, CAST(units AS BIGINT) AS units, CAST(DATE '2026-01-02' - day AS INTEGER) AS age_days FROM taken
UNION ALL
SELECT s.product_id, NULL, CAST(stock_quantity - coalesce(t.units, 0) AS BIGINT), NULL
FROM stock s LEFT JOIN (SELECT row, sum(units) AS units FROM taken GROUP BY row) t USING (row)
WHERE stock_quantity > coalesce(t.units, 0)
