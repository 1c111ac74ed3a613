WITH loaded_orders AS (
    SELECT * FROM src_orders
    WHERE (abs(round(total_amount, 2)) > 99999999.99 OR length(notes) > 200) IS NOT TRUE
),
counts (table_name, rows_read, rows_written, changed_rows, orphan_rows) AS (
    SELECT 'customers', count(*), count(*), 0, 0 FROM src_customers
    UNION ALL
    SELECT 'employees', count(*), count(*), 0,
           count(*) FILTER (manager_id NOT IN (SELECT employee_id FROM src_employees))
    FROM src_employees
    UNION ALL
    SELECT 'orders', (SELECT count(*) FROM src_orders), count(*),
           count(*) FILTER (total_amount <> round(total_amount, 2)),
           count(*) FILTER (customer_id NOT IN (SELECT customer_id FROM src_customers))
    FROM loaded_orders
)
SELECT table_name, rows_read, rows_written, rows_read - rows_written AS failed_rows,
       changed_rows, orphan_rows,
       if(failed_rows > 0, 'PARTIAL', 'SUCCESS') AS load_status,
       if(failed_rows + changed_rows + orphan_rows = 0, 'PASS', 'FAIL') AS validation
FROM counts
