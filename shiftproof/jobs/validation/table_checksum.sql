WITH all_orders AS (
    SELECT 'src_orders' AS table_name, * FROM src_orders
    UNION ALL BY NAME SELECT 'tgt_orders' AS table_name, * FROM tgt_orders
),
all_customers AS (
    SELECT 'src_customers' AS table_name, * FROM src_customers
    UNION ALL BY NAME SELECT 'tgt_customers' AS table_name, * FROM tgt_customers
),
written (table_name, cells) AS (
    SELECT table_name,
           [order_id::VARCHAR, customer_id::VARCHAR, product_id::VARCHAR,
            strftime(order_date, '%Y-%m-%d %H:%M:%S.%f'), quantity::VARCHAR, total_amount::VARCHAR,
            rtrim(order_status, ' '), rtrim(notes, ' '),
            strftime(last_modified, '%Y-%m-%d %H:%M:%S.%f')]
    FROM all_orders
    UNION ALL
    SELECT table_name,
           [customer_id::VARCHAR, rtrim(customer_name, ' '), rtrim(email, ' '), rtrim(city, ' '),
            strftime(created_date, '%Y-%m-%d %H:%M:%S.%f')]
    FROM all_customers
),
canonical AS (
    SELECT table_name, array_to_string([
        CASE WHEN cell IS NULL THEN '\N'
             WHEN NOT regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?') THEN cell
             ELSE if(regexp_matches(cell, '-.*[1-9]'), '-', '')
                  || regexp_extract(cell, '^[+-]?0*([0-9]+)', 1)
                  || regexp_extract(cell, '\.[0-9]*[1-9]') END
        FOR cell IN cells], '|') AS row_text
    FROM written
)
SELECT table_name, count(row_text) AS row_count,
       coalesce(sum(('0x' || sha256(row_text)[:15])::BIGINT), 0)::VARCHAR AS checksum
FROM (VALUES ('src_orders'), ('tgt_orders'), ('src_customers'), ('tgt_customers')) t (table_name)
LEFT JOIN canonical USING (table_name)
GROUP BY table_name
