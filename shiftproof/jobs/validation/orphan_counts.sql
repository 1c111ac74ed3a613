WITH children (foreign_key, child, parent) AS (
    SELECT 'source_order_customer', o.customer_id, c.customer_id
    FROM src_orders o LEFT JOIN src_customers c ON o.customer_id = c.customer_id
    UNION ALL
    SELECT 'target_order_customer', o.customer_id, c.customer_id
    FROM tgt_orders o LEFT JOIN tgt_customers c ON o.customer_id = c.customer_id
    UNION ALL
    SELECT 'employee_manager', e.manager_id, m.employee_id
    FROM src_employees e LEFT JOIN src_employees m ON e.manager_id = m.employee_id
),
declared (foreign_key) AS (
    VALUES ('source_order_customer'), ('target_order_customer'), ('employee_manager')
)
SELECT d.foreign_key, count(child) AS checked_rows,
       count(c.foreign_key) - count(child) AS null_rows,
       count(child) FILTER (parent IS NULL) AS orphan_rows,
       count(DISTINCT child) FILTER (parent IS NULL) AS missing_parents,
       if(orphan_rows = 0, 'PASS', 'FAIL') AS status
FROM declared d LEFT JOIN children c ON d.foreign_key = c.foreign_key
GROUP BY d.foreign_key
