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
source_head AS (
    SELECT DISTINCT order_id, dense_rank() OVER (ORDER BY order_id)::INTEGER AS source_position
    FROM s WHERE order_id IS NOT NULL QUALIFY source_position <= 10
),
target_head AS (
    SELECT DISTINCT order_id, dense_rank() OVER (ORDER BY order_id)::INTEGER AS target_position
    FROM t WHERE order_id IS NOT NULL QUALIFY target_position <= 10
)
SELECT order_id, source_position, target_position,
       CASE WHEN target_position IS NULL THEN 'source_only'
            WHEN source_position IS NULL THEN 'target_only'
            WHEN order_id IN (SELECT order_id FROM (FROM t EXCEPT FROM s)) THEN 'changed'
            ELSE 'match' END AS outcome
FROM source_head FULL JOIN target_head USING (order_id)
