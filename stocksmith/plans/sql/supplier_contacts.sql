SELECT supplier_name, contact_name, email, phone FROM suppliers
