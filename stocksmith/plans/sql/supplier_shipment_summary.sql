WITH sh AS (SELECT shipment_id, product_id, supplier_id, quantity_received, CASE WHEN regexp_full_match(trim(shipment_date), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND NOT starts_with(trim(shipment_date), '0000') THEN CAST(try_strptime(trim(shipment_date), '%Y-%m-%d') AS DATE) END AS shipment_date FROM shipments)
SELECT supplier_id, count(*) AS shipments, CAST(coalesce(sum(quantity_received), 0) AS BIGINT) AS units,
       count(DISTINCT product_id) AS products, min(shipment_date) AS first_date, max(shipment_date) AS last_date
FROM sh GROUP BY supplier_id
