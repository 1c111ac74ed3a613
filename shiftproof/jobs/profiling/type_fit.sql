WITH declared (table_name, column_name) AS (
    VALUES ('src_customers', 'credit_limit'),
           ('src_customers', 'birth_date'),
           ('src_customers', 'is_active'),
           ('src_customers', 'loyalty_points'),
           ('src_customers', 'postal_code'),
           ('src_orders', 'quantity'),
           ('src_orders', 'total_amount')
),
cells (column_name, cell) AS (
    SELECT 'credit_limit', nullif(trim(credit_limit, ' '), '') FROM src_customers
    UNION ALL SELECT 'birth_date', nullif(trim(birth_date, ' '), '') FROM src_customers
    UNION ALL SELECT 'is_active', nullif(trim(is_active, ' '), '') FROM src_customers
    UNION ALL SELECT 'loyalty_points', nullif(trim(loyalty_points, ' '), '') FROM src_customers
    UNION ALL SELECT 'postal_code', nullif(trim(postal_code, ' '), '') FROM src_customers
    UNION ALL SELECT 'quantity', quantity::VARCHAR FROM src_orders
    UNION ALL SELECT 'total_amount', rtrim(rtrim(total_amount::VARCHAR, '0'), '.') FROM src_orders
),
numbers AS (
    SELECT *, if(regexp_full_match(cell, '[+-]?(0|[1-9][0-9]*)(\.[0-9]+)?'), cell, NULL) AS number
    FROM cells
)
SELECT column_name, count(cell) AS value_count, count(number) AS numeric_count,
       coalesce(max(length(cell)), 0)::INTEGER AS max_length,
       coalesce(max(length(regexp_extract(number, '[0-9]+'))), 0)::INTEGER AS int_digits,
       coalesce(max(length(regexp_extract(number, '\.([0-9]*[1-9])', 1))), 0)::INTEGER AS max_scale,
       CASE WHEN value_count = 0 THEN 'NVARCHAR(1)'
            WHEN numeric_count < value_count OR int_digits + max_scale > 38
            THEN 'NVARCHAR(' || if(max_length > 4000, 'MAX', max_length::VARCHAR) || ')'
            WHEN bool_and(cell IN ('0', '1')) THEN 'BIT'
            WHEN max_scale = 0 AND int_digits <= 4 THEN 'SMALLINT'
            WHEN max_scale = 0 AND int_digits <= 9 THEN 'INT'
            WHEN max_scale = 0 AND int_digits <= 18 THEN 'BIGINT'
            ELSE 'DECIMAL(' || (int_digits + max_scale) || ',' || max_scale || ')'
       END AS proposed_type
FROM declared LEFT JOIN numbers USING (column_name)
GROUP BY column_name
