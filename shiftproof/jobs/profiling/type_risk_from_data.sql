WITH texts AS (
    SELECT nullif(trim(credit_limit, ' '), '') AS credit,
           nullif(trim(loyalty_points, ' '), '') AS points,
           regexp_full_match(credit, '[+-]?[0-9]+(\.[0-9]+)?') AS credit_ok,
           regexp_full_match(points, '[+-]?[0-9]+(\.[0-9]+)?') AS points_ok,
           abs(TRY_CAST(split_part(credit, '.', 1) AS DOUBLE)) AS whole_credit,
           TRY_CAST(split_part(points, '.', 1) AS DOUBLE) AS whole_points,
           regexp_matches(points, '\.0*[1-9]') AS part_points
    FROM src_customers
),
counts (column_name, target_type, unconvertible_rows, oversize_rows, rounded_rows) AS (
    SELECT 'order_id', 'INT', 0,
           count(*) FILTER (order_id NOT BETWEEN -2147483648 AND 2147483647), 0
    FROM src_orders
    UNION ALL
    SELECT 'quantity', 'INT', 0, 0, 0
    UNION ALL
    SELECT 'total_amount', 'DECIMAL(10,2)', 0, count(*) FILTER (abs(total_amount) > 99999999.99),
           count(*) FILTER (total_amount % 0.01 <> 0)
    FROM src_orders
    UNION ALL
    SELECT 'notes', 'NVARCHAR(200)', 0, count(*) FILTER (length(rtrim(notes, ' ')) > 200), 0
    FROM src_orders
    UNION ALL
    SELECT 'order_date', 'DATETIME2(0)', 0, 0, count(*) FILTER (epoch_us(order_date) % 1000000 <> 0)
    FROM src_orders
    UNION ALL
    SELECT 'last_modified', 'DATETIME2(0)', 0, 0,
           count(*) FILTER (epoch_us(last_modified) % 1000000 <> 0)
    FROM src_orders
    UNION ALL
    SELECT 'credit_limit', 'DECIMAL(10,2)', count(*) FILTER (NOT credit_ok),
           count(*) FILTER (credit_ok AND (whole_credit > 99999999
               OR whole_credit = 99999999 AND regexp_matches(credit, '\.990*[1-9]'))),
           count(*) FILTER (credit_ok AND regexp_matches(credit, '\...0*[1-9]'))
    FROM texts
    UNION ALL
    SELECT 'loyalty_points', 'SMALLINT', count(*) FILTER (NOT points_ok),
           count(*) FILTER (points_ok AND (whole_points NOT BETWEEN -32768 AND 32767
               OR whole_points IN (-32768, 32767) AND part_points)),
           count(*) FILTER (points_ok AND part_points)
    FROM texts
    UNION ALL
    SELECT 'salary', 'INT', 0, 0, count(*) FILTER (salary % 1 <> 0) FROM src_employees
)
SELECT *,
       CASE WHEN unconvertible_rows + oversize_rows > 0 THEN 'High'
            WHEN rounded_rows > 0 THEN 'Medium'
            ELSE 'Low' END AS risk,
       CASE WHEN unconvertible_rows > 0 THEN 'unconvertible'
            WHEN oversize_rows > 0 THEN 'oversize'
            WHEN rounded_rows > 0 THEN 'rounded'
            ELSE 'fits' END AS reason
FROM counts
