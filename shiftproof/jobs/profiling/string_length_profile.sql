WITH declared (table_name, column_name, defined_length) AS (
    VALUES ('src_customers', 'customer_name', 50),
           ('src_customers', 'email', 100),
           ('src_customers', 'city', 50),
           ('src_customers', 'phone', 20),
           ('src_orders', 'order_status', 10),
           ('src_orders', 'notes', 200),
           ('src_employees', 'resume_text', 4000)
),
cells (column_name, cell) AS (
    SELECT 'customer_name', customer_name FROM src_customers
    UNION ALL SELECT 'email', email FROM src_customers
    UNION ALL SELECT 'city', city FROM src_customers
    UNION ALL SELECT 'phone', phone FROM src_customers
    UNION ALL SELECT 'order_status', order_status FROM src_orders
    UNION ALL SELECT 'notes', notes FROM src_orders
    UNION ALL SELECT 'resume_text', resume_text FROM src_employees
),
lengths AS (SELECT column_name, length(rtrim(cell, ' '))::INTEGER AS n FROM cells)
SELECT table_name, column_name, defined_length, min(n) AS min_length, max(n) AS max_length,
       avg(n) AS avg_length, count(*) FILTER (n > defined_length) AS truncated_rows,
       if(truncated_rows = 0, 'PASS', 'FAIL') AS status
FROM declared LEFT JOIN lengths USING (column_name)
GROUP BY table_name, column_name, defined_length
