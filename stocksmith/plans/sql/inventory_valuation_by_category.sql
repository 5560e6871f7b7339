SELECT min(category) AS category, count(*) AS products, CAST(coalesce(sum(stock_quantity), 0) AS BIGINT) AS units,
       coalesce(CAST(round(sum((CAST(stock_quantity AS DECIMAL(18,0)) * CAST(price AS DECIMAL(18,6)))), 2) AS DOUBLE), 0.0) AS value
FROM products GROUP BY lower(strip_accents(category))
