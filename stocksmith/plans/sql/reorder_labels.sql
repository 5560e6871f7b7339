SELECT r.reorder_id, 'ID ' || coalesce(CAST(r.reorder_id AS VARCHAR), 'None') || ' - ' || coalesce(p.product_name, 'None') AS label
FROM reorders r JOIN products p ON p.product_id = r.product_id
