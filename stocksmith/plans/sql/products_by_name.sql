WITH g AS (
  SELECT min(product_name) AS name, count(*) AS n FROM products WHERE product_name IS NOT NULL
  GROUP BY lower(strip_accents(product_name)) ORDER BY n DESC, name LIMIT 1
)
SELECT p.* FROM products p, g WHERE lower(strip_accents(p.product_name)) = lower(strip_accents(g.name))
