WITH declared (table_name, column_name) AS (
    VALUES ('src_orders', 'quantity'),
           ('src_orders', 'total_amount'),
           ('src_employees', 'salary'),
           ('src_employees', 'commission_pct'),
           ('src_employees', 'review_score'),
           ('src_employees', 'notice_seconds')
),
cells (column_name, cell) AS (
    SELECT 'quantity', quantity::DOUBLE FROM src_orders
    UNION ALL SELECT 'total_amount', total_amount::DOUBLE FROM src_orders
    UNION ALL SELECT 'salary', salary::DOUBLE FROM src_employees
    UNION ALL SELECT 'commission_pct', commission_pct::DOUBLE FROM src_employees
    UNION ALL SELECT 'review_score', review_score::DOUBLE FROM src_employees
    UNION ALL SELECT 'notice_seconds', notice_seconds::DOUBLE FROM src_employees
)
SELECT table_name, column_name, count(*) FILTER (isfinite(cell)) AS value_count,
       count(*) FILTER (NOT isfinite(cell)) AS non_finite_count,
       min(cell) FILTER (isfinite(cell)) AS min_value,
       max(cell) FILTER (isfinite(cell)) AS max_value,
       fsum(cell) FILTER (isfinite(cell)) AS sum_value, sum_value / value_count AS avg_value
FROM declared LEFT JOIN cells USING (column_name)
GROUP BY table_name, column_name
