SELECT count(DISTINCT lower(strip_accents(category))) AS total_categories FROM products
