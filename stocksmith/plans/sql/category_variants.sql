SELECT min(category) AS category, list_sort(list(DISTINCT category)) AS spellings, count(*) AS products
FROM products WHERE category IS NOT NULL GROUP BY lower(strip_accents(category))
