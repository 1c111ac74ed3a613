WITH counts (table_name, source_rows, target_exists, target_rows, would_reject) AS (
    SELECT 'customers', count(*), true, (SELECT count(*) FROM tgt_customers), 0 FROM src_customers
    UNION ALL
    SELECT 'employees', count(*), false, NULL, 0 FROM src_employees
    UNION ALL
    SELECT 'orders', count(*), true, (SELECT count(*) FROM tgt_orders),
           count(*) FILTER (abs(round(total_amount, 2)) > 99999999.99 OR length(notes) > 200)
    FROM src_orders
)
SELECT *, CAST(sum(source_rows) OVER () AS BIGINT) AS estimated_rows,
       CASE WHEN estimated_rows >= 10000000 THEN 50000
            WHEN estimated_rows >= 1000000 THEN 20000
            ELSE 5000 END AS batch_size,
       bool_and(target_exists) OVER () AS ready
FROM counts
