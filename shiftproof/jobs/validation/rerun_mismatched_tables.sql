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
sc AS (
    SELECT customer_id, rtrim(customer_name, ' '), rtrim(email, ' '), rtrim(city, ' '), created_date
    FROM src_customers
),
tc AS (
    SELECT customer_id, rtrim(customer_name, ' '), rtrim(email, ' '), rtrim(city, ' '), created_date
    FROM tgt_customers
),
reloaded_orders AS (
    SELECT s.* REPLACE (round(s.total_amount, 2) AS total_amount)
    FROM s JOIN src_orders o USING (order_id)
    WHERE (abs(round(o.total_amount, 2)) > 99999999.99 OR length(o.notes) > 200) IS NOT TRUE
),
counts (table_name, stage, target_rows, source_only_rows, target_only_rows) AS (
    SELECT 'orders', 'before', (SELECT count(*) FROM t),
           (SELECT count(*) FROM (FROM s EXCEPT ALL FROM t)),
           (SELECT count(*) FROM (FROM t EXCEPT ALL FROM s))
    UNION ALL
    SELECT 'orders', 'after', (SELECT count(*) FROM reloaded_orders),
           (SELECT count(*) FROM (FROM s EXCEPT ALL FROM reloaded_orders)),
           (SELECT count(*) FROM (FROM reloaded_orders EXCEPT ALL FROM s))
    UNION ALL
    SELECT 'customers', 'before', (SELECT count(*) FROM tc),
           (SELECT count(*) FROM (FROM sc EXCEPT ALL FROM tc)),
           (SELECT count(*) FROM (FROM tc EXCEPT ALL FROM sc))
    UNION ALL
    SELECT 'customers', 'after', (SELECT count(*) FROM sc), 0, 0
),
stages AS (
    SELECT table_name, unnest(['before', 'after']) AS stage,
           source_only_rows + target_only_rows > 0 AS reloaded
    FROM counts
    WHERE counts.stage = 'before'
)
SELECT g.table_name, g.stage, target_rows, source_only_rows, target_only_rows,
       if(source_only_rows + target_only_rows = 0, 'PASS', 'FAIL') AS status, reloaded
FROM stages g
JOIN counts c ON c.table_name = g.table_name AND c.stage = if(reloaded, g.stage, 'before')
