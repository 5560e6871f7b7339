SELECT r.reorder_id, p.product_name FROM reorders r JOIN products p ON p.product_id = r.product_id
