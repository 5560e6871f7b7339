SELECT count(*) AS total_products FROM products
