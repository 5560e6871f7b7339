SELECT p.product_id, p.product_name, p.stock_quantity, p.reorder_level, p.supplier_id,
       s.supplier_name, s.contact_name, s.email, s.phone
FROM products p LEFT JOIN suppliers s ON s.supplier_id = p.supplier_id
WHERE p.stock_quantity < p.reorder_level
  AND p.product_id NOT IN (SELECT product_id FROM reorders WHERE lower(strip_accents(status)) = 'pending')
