WITH source_nulls AS (
    SELECT 'orders' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM src_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'customers', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM src_customers) ON COLUMNS(*))
),
target_nulls AS (
    SELECT 'orders' AS table_name, *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM tgt_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'customers', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM tgt_customers) ON COLUMNS(*))
),
by_column AS (
    SELECT table_name, CAST(count(*) AS INTEGER) AS target_columns,
           coalesce(string_agg(name, ',' ORDER BY name) FILTER (s.value <> t.value), '')
               AS null_mismatches
    FROM target_nulls t LEFT JOIN source_nulls s USING (table_name, name)
    GROUP BY table_name
),
by_key (table_name, source_rows, target_rows, duplicate_groups, duplicate_rows) AS (
    SELECT 'orders', (SELECT count(*) FROM src_orders), coalesce(sum(n), 0)::BIGINT,
           count(*) FILTER (n > 1), coalesce(sum(n) FILTER (n > 1), 0)::BIGINT
    FROM (SELECT count(*) AS n FROM tgt_orders GROUP BY order_id)
    UNION ALL
    SELECT 'customers', (SELECT count(*) FROM src_customers), coalesce(sum(n), 0)::BIGINT,
           count(*) FILTER (n > 1), coalesce(sum(n) FILTER (n > 1), 0)::BIGINT
    FROM (SELECT count(*) AS n FROM tgt_customers GROUP BY customer_id)
)
SELECT table_name, source_rows, target_rows, source_rows - target_rows AS row_difference,
       null_mismatches, duplicate_groups, duplicate_rows, target_columns,
       row_difference = 0 AND null_mismatches = '' AND duplicate_groups = 0 AS passed
FROM by_key JOIN by_column USING (table_name)
