WITH counts (table_name, column_name, total_rows, filled_count, distinct_count) AS (
    SELECT 'src_customers', name, (SELECT count(*) FROM src_customers), value[1], value[2]
    FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM src_customers)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'src_employees', name, (SELECT count(*) FROM src_employees), value[1], value[2]
    FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM src_employees)
          ON COLUMNS(*))
    UNION ALL
    SELECT 'src_orders', name, (SELECT count(*) FROM src_orders), value[1], value[2]
    FROM (UNPIVOT (SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM src_orders)
          ON COLUMNS(*))
)
SELECT table_name, column_name, total_rows, total_rows - filled_count AS null_count, filled_count,
       distinct_count, distinct_count = total_rows AS is_unique
FROM counts
