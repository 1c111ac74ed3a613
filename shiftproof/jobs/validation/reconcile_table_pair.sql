WITH s AS (
    SELECT order_id, customer_id, product_id, order_date, quantity,
           CAST(total_amount AS DECIMAL(18, 4)) AS total_amount,
           rtrim(order_status, ' ') AS order_status, rtrim(notes, ' ') AS notes, last_modified
    FROM src_orders
),
t AS (
    SELECT order_id, customer_id, product_id, order_date, quantity,
           CAST(total_amount AS DECIMAL(18, 4)) AS total_amount,
           rtrim(order_status, ' ') AS order_status, rtrim(notes, ' ') AS notes, last_modified
    FROM tgt_orders
),
sides (side) AS (VALUES ('source'), ('target')),
both_sides AS (SELECT 'source' AS side, * FROM s UNION ALL SELECT 'target', * FROM t),
kinds (column_name, kind) AS (
    VALUES ('order_id', 'number'), ('customer_id', 'number'), ('product_id', 'number'),
           ('order_date', 'time'), ('quantity', 'number'), ('total_amount', 'number'),
           ('order_status', 'text'), ('notes', 'text'), ('last_modified', 'time')
),
cells AS (
    FROM (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM both_sides)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (side))))
),
profiles AS (
    SELECT d.side, k.column_name, kind, count(c.side) AS n, count(cell) AS filled,
           count(DISTINCT cell) AS distinct_values, coalesce(max(length(cell)), 0) AS longest,
           min(TRY_CAST(cell AS DECIMAL(38, 4))) AS least_number,
           max(TRY_CAST(cell AS DECIMAL(38, 4))) AS greatest_number,
           sum(TRY_CAST(cell AS DECIMAL(38, 4))) FILTER (kind = 'number') AS total,
           strftime(min(TRY_CAST(cell AS TIMESTAMP)), '%Y-%m-%d %H:%M:%S.%f') AS earliest,
           strftime(max(TRY_CAST(cell AS TIMESTAMP)), '%Y-%m-%d %H:%M:%S.%f') AS latest
    FROM sides d
    CROSS JOIN kinds k
    LEFT JOIN cells c ON c.side = d.side AND c.column_name = k.column_name
    GROUP BY ALL
),
numbers (side, check_name, column_name, number) AS (
    SELECT side, 'Row Count Match', '*', n FROM profiles WHERE column_name = 'order_id'
    UNION ALL SELECT side, 'Null PK', column_name, n - filled
              FROM profiles WHERE column_name = 'order_id'
    UNION ALL SELECT side, 'Duplicate PK', column_name, n - distinct_values
              FROM profiles WHERE column_name = 'order_id'
    UNION ALL SELECT side, 'NULL Count', column_name, n - filled FROM profiles
    UNION ALL SELECT side, 'Column Count', column_name, filled FROM profiles
    UNION ALL SELECT side, 'Distinct Values', column_name, distinct_values FROM profiles
    UNION ALL SELECT side, 'MIN', column_name, least_number FROM profiles WHERE kind = 'number'
    UNION ALL SELECT side, 'MAX', column_name, greatest_number FROM profiles WHERE kind = 'number'
    UNION ALL SELECT side, 'SUM', column_name, total FROM profiles WHERE kind = 'number'
    UNION ALL SELECT side, 'Max String Length', column_name, longest
              FROM profiles WHERE kind = 'text'
),
measured (side, check_name, column_name, shown) AS (
    SELECT side, check_name, column_name, rtrim(rtrim(number::VARCHAR, '0'), '.') FROM numbers
    UNION ALL SELECT side, 'MIN', column_name, earliest FROM profiles WHERE kind = 'time'
    UNION ALL SELECT side, 'MAX', column_name, latest FROM profiles WHERE kind = 'time'
),
compared AS (
    SELECT check_name, column_name, max(shown) FILTER (side = 'source') AS source_value,
           max(shown) FILTER (side = 'target') AS target_value
    FROM measured
    GROUP BY ALL
)
SELECT check_name, column_name,
       CASE WHEN check_name LIKE '% PK' THEN 'integrity'
            WHEN check_name LIKE '%Count%' THEN 'completeness'
            ELSE 'accuracy' END AS category,
       source_value, target_value,
       if(CASE WHEN check_name LIKE '% PK' THEN source_value = '0' AND target_value = '0'
               WHEN check_name = 'Max String Length'
               THEN TRY_CAST(target_value AS INTEGER) >= TRY_CAST(source_value AS INTEGER)
               ELSE source_value IS NOT DISTINCT FROM target_value END, 'PASS', 'FAIL') AS status
FROM compared
UNION ALL
SELECT 'Checksum Match', '*', 'accuracy', NULL, NULL,
       if(EXISTS (FROM s EXCEPT ALL FROM t) OR EXISTS (FROM t EXCEPT ALL FROM s), 'FAIL', 'PASS')
