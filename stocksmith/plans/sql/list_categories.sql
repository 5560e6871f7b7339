SELECT min(category) AS category FROM products GROUP BY lower(strip_accents(category)) ORDER BY lower(strip_accents(category)) NULLS FIRST
