WITH lead AS (
  SELECT product_id, greatest(CAST(ceil(avg(lead_days)) AS INTEGER), 1) AS lead_days
  FROM (WITH ro AS (SELECT reorder_id, product_id, reorder_quantity, CASE WHEN regexp_full_match(trim(reorder_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(reorder_date), '0000') THEN CAST(try_strptime(trim(reorder_date), '%Y-%m-%d') AS DATE) END AS reorder_date, status FROM reorders), sh AS (SELECT shipment_id, product_id, supplier_id, quantity_received, CASE WHEN regexp_full_match(trim(shipment_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(shipment_date), '0000') THEN CAST(try_strptime(trim(shipment_date), '%Y-%m-%d') AS DATE) END AS shipment_date FROM shipments),
recv AS (
  SELECT * FROM ro
  WHERE lower(strip_accents(status)) = 'received' AND product_id IS NOT NULL AND reorder_date IS NOT NULL
),
days AS (
  SELECT product_id, shipment_date AS day, min(supplier_id) AS sup FROM sh
  WHERE product_id IS NOT NULL AND shipment_date IS NOT NULL GROUP BY product_id, shipment_date
),
matched AS (
  SELECT r.reorder_id, r.product_id, r.reorder_date, r.reorder_quantity,
         (SELECT min(d.day) FROM days d WHERE d.product_id = r.product_id AND d.day >= r.reorder_date) AS received_date
  FROM recv r
),
lead AS (
  SELECT m.reorder_id, m.product_id, m.reorder_date, m.received_date, d.sup AS supplier_id, m.reorder_quantity,
         CAST(m.received_date - m.reorder_date AS INTEGER) AS lead_days
  FROM matched m LEFT JOIN days d ON d.product_id = m.product_id AND d.day = m.received_date
)
SELECT * FROM lead) GROUP BY product_id HAVING count(lead_days) > 0
),
se AS (SELECT product_id, change_quantity, change_type, CASE WHEN regexp_full_match(trim(entry_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(entry_date), '0000') THEN CAST(try_strptime(trim(entry_date), '%Y-%m-%d') AS DATE) END AS day FROM stock_entries),
daily AS (
  SELECT product_id, day, sum(CASE WHEN lower(strip_accents(change_type)) = 'sale' THEN abs(CAST(change_quantity AS BIGINT)) END) AS units
  FROM se WHERE product_id IS NOT NULL AND day IS NOT NULL GROUP BY ALL
),
followed AS (
  SELECT product_id, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM se), INTERVAL 1 DAY)) AS DATE) AS day
  FROM daily WHERE product_id IN (SELECT product_id FROM lead) GROUP BY product_id
),
sums AS (
  SELECT product_id, day, lead_days, sum(coalesce(units, 0)) OVER (PARTITION BY product_id ORDER BY day) AS total,
         row_number() OVER (PARTITION BY product_id ORDER BY day) AS k, count(*) OVER (PARTITION BY product_id) AS days
  FROM followed LEFT JOIN daily USING (product_id, day) JOIN lead USING (product_id)
),
runs AS (
  SELECT product_id, total - coalesce(lag(total, lead_days) OVER (PARTITION BY product_id ORDER BY day), 0) AS units, k, lead_days, days FROM sums
),
points AS (
  SELECT product_id, quantile_disc(units, 0.95) AS reorder_point FROM runs WHERE k >= least(lead_days, days) GROUP BY product_id
)
SELECT product_id, lead_days, CAST(coalesce(reorder_point, 0) AS BIGINT) AS reorder_point
FROM lead LEFT JOIN points USING (product_id) WHERE product_id IN (SELECT product_id FROM products)
