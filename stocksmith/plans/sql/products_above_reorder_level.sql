SELECT product_name, product_id, stock_quantity, reorder_level FROM products WHERE stock_quantity > reorder_level
