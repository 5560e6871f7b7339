SELECT product_name, count(DISTINCT product_id) AS ids, min(product_id) AS smallest_id
FROM products WHERE product_name IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_name HAVING count(DISTINCT product_id) >= 2
