SELECT p.product_name, s.supplier_name, p.stock_quantity, p.reorder_level
FROM products p JOIN suppliers s ON s.supplier_id = p.supplier_id
ORDER BY lower(strip_accents(p.product_name)) NULLS FIRST, p.product_id
