SELECT * FROM src_customers
