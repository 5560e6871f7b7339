SELECT count(*) AS total_suppliers FROM suppliers
