WITH s (table_name, column_name, nulls, empties) AS (
    SELECT 'orders', 'order_status', count(*) - count(order_status),
           count(*) FILTER (order_status = '') FROM src_orders
    UNION ALL
    SELECT 'orders', 'notes', count(*) - count(notes),
           count(*) FILTER (notes = '') FROM src_orders
    UNION ALL
    SELECT 'customers', 'customer_name', count(*) - count(customer_name),
           count(*) FILTER (customer_name = '') FROM src_customers
    UNION ALL
    SELECT 'customers', 'email', count(*) - count(email),
           count(*) FILTER (email = '') FROM src_customers
    UNION ALL
    SELECT 'customers', 'city', count(*) - count(city),
           count(*) FILTER (city = '') FROM src_customers
),
t (table_name, column_name, nulls, empties) AS (
    SELECT 'orders', 'order_status', count(*) - count(order_status),
           count(*) FILTER (order_status = '') FROM tgt_orders
    UNION ALL
    SELECT 'orders', 'notes', count(*) - count(notes),
           count(*) FILTER (notes = '') FROM tgt_orders
    UNION ALL
    SELECT 'customers', 'customer_name', count(*) - count(customer_name),
           count(*) FILTER (customer_name = '') FROM tgt_customers
    UNION ALL
    SELECT 'customers', 'email', count(*) - count(email),
           count(*) FILTER (email = '') FROM tgt_customers
    UNION ALL
    SELECT 'customers', 'city', count(*) - count(city),
           count(*) FILTER (city = '') FROM tgt_customers
)
SELECT table_name, column_name, s.nulls AS source_nulls, s.empties AS source_empty,
       t.nulls AS target_nulls, t.empties AS target_empty,
       CASE WHEN s.nulls = t.nulls AND s.empties = t.empties THEN 'same'
            WHEN s.nulls + s.empties = t.nulls + t.empties THEN 'swapped'
            ELSE 'different' END AS finding
FROM s JOIN t USING (table_name, column_name)
