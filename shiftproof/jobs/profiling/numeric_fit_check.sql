WITH declared (table_name, column_name, target_precision, target_scale, largest, step) AS (
    VALUES ('src_orders', 'total_amount', 10, 2, 99999999.99, 0.01),
           ('src_orders', 'quantity', 4, 0, 9999, 1),
           ('src_orders', 'order_id', 10, 0, 9999999999, 1),
           ('src_employees', 'salary', 8, 2, 999999.99, 0.01),
           ('src_employees', 'commission_pct', 1, 1, 0.9, 0.1)
),
cells (column_name, cell) AS (
    SELECT 'total_amount', total_amount::DECIMAL(30, 4) FROM src_orders
    UNION ALL SELECT 'quantity', quantity::DECIMAL(30, 4) FROM src_orders
    UNION ALL SELECT 'order_id', order_id::DECIMAL(30, 4) FROM src_orders
    UNION ALL SELECT 'salary', salary::DECIMAL(30, 4) FROM src_employees
    UNION ALL SELECT 'commission_pct', commission_pct::DECIMAL(30, 4) FROM src_employees
)
SELECT table_name, column_name, target_precision, target_scale, count(cell) AS checked_rows,
       count(*) FILTER (abs(cell) > largest) AS overflow_rows,
       count(*) FILTER (cell % step <> 0) AS scale_loss_rows,
       if(overflow_rows + scale_loss_rows = 0, 'PASS', 'FAIL') AS status
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY table_name, column_name, target_precision, target_scale
