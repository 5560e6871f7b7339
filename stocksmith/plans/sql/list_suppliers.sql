SELECT supplier_id, supplier_name FROM suppliers ORDER BY lower(strip_accents(supplier_name)) NULLS FIRST, supplier_id NULLS FIRST
