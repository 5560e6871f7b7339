SELECT product_id, product_name FROM products ORDER BY lower(strip_accents(product_name)) NULLS FIRST, product_id NULLS FIRST
