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
sources (table_name, n, filled, keys, differs) AS (
    SELECT 'orders', count(*), count(order_id), count(DISTINCT order_id),
           EXISTS (FROM s EXCEPT ALL FROM t) OR EXISTS (FROM t EXCEPT ALL FROM s)
    FROM s
    UNION ALL
    SELECT 'customers', count(*), count(customer_id), count(DISTINCT customer_id),
           EXISTS (FROM sc EXCEPT ALL FROM tc) OR EXISTS (FROM tc EXCEPT ALL FROM sc)
    FROM sc
),
targets (table_name, tn, tfilled, tkeys) AS (
    SELECT 'orders', count(*), count(order_id), count(DISTINCT order_id) FROM t
    UNION ALL
    SELECT 'customers', count(*), count(customer_id), count(DISTINCT customer_id) FROM tc
),
pairs AS (FROM sources JOIN targets USING (table_name)),
checks (table_name, check_name, source_value, target_value, passed) AS (
    SELECT table_name, 'Row Count Match', n::VARCHAR, tn::VARCHAR, n = tn FROM pairs
    UNION ALL
    SELECT table_name, 'Null PK', n - filled, tn - tfilled, n = filled AND tn = tfilled FROM pairs
    UNION ALL
    SELECT table_name, 'Duplicate PK', n - keys, tn - tkeys, n = keys AND tn = tkeys FROM pairs
    UNION ALL
    SELECT table_name, 'Checksum Match', NULL, NULL, NOT differs FROM pairs
    UNION ALL
    SELECT '_SUMMARY', 'Total Row Count Match', sum(n), sum(tn), sum(n) = sum(tn) FROM pairs
    UNION ALL
    SELECT '_SUMMARY', 'Table-Level Match Ratio', count(*) FILTER (n = tn) || '/2', '1.00',
           bool_and(n = tn)
    FROM pairs
)
SELECT * EXCLUDE (passed), if(passed, 'PASS', 'FAIL') AS status,
       if(bool_and(passed) OVER (PARTITION BY table_name), 'PASS', 'FAIL') AS table_status,
       if(bool_and(passed) OVER (), 'PASS', 'FAIL') AS run_status
FROM checks
