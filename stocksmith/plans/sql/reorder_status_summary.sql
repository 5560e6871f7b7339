SELECT min(status) AS status, count(*) AS reorders, CAST(coalesce(sum(reorder_quantity), 0) AS BIGINT) AS quantity,
       count(DISTINCT product_id) AS products
FROM reorders GROUP BY lower(strip_accents(status))
