SELECT n.seq, n.product_name,
       (SELECT min(p.product_id) FROM products p WHERE p.product_name = n.product_name) AS product_id
FROM new_products n
