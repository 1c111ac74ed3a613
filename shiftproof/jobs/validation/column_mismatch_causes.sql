WITH differing (order_id, column_name, original, copied, is_rounded, is_midnight) AS (
    SELECT order_id, 'customer_id', s.customer_id::VARCHAR, t.customer_id::VARCHAR,
           false, false
    FROM src_orders s JOIN tgt_orders t USING (order_id)
    WHERE s.customer_id IS DISTINCT FROM t.customer_id
    UNION ALL
    SELECT order_id, 'product_id', s.product_id::VARCHAR, t.product_id::VARCHAR,
           false, false
    FROM src_orders s JOIN tgt_orders t USING (order_id)
    WHERE s.product_id IS DISTINCT FROM t.product_id
    UNION ALL
    SELECT order_id, 'order_date', s.order_date::VARCHAR, t.order_date::VARCHAR,
           false, date_trunc('day', s.order_date) = t.order_date
    FROM src_orders s JOIN tgt_orders t USING (order_id)
    WHERE s.order_date IS DISTINCT FROM t.order_date
    UNION ALL
    SELECT order_id, 'quantity', s.quantity::VARCHAR, t.quantity::VARCHAR,
           false, false
    FROM src_orders s JOIN tgt_orders t USING (order_id)
    WHERE s.quantity IS DISTINCT FROM t.quantity
    UNION ALL
    SELECT order_id, 'total_amount', s.total_amount::VARCHAR, t.total_amount::VARCHAR,
           round(s.total_amount, 2) = t.total_amount, false
    FROM src_orders s JOIN tgt_orders t USING (order_id)
    WHERE s.total_amount IS DISTINCT FROM t.total_amount
    UNION ALL
    SELECT order_id, 'order_status', s.order_status::VARCHAR, t.order_status::VARCHAR,
           false, false
    FROM src_orders s JOIN tgt_orders t USING (order_id)
    WHERE s.order_status IS DISTINCT FROM t.order_status
    UNION ALL
    SELECT order_id, 'notes', s.notes::VARCHAR, t.notes::VARCHAR,
           false, false
    FROM src_orders s JOIN tgt_orders t USING (order_id)
    WHERE s.notes IS DISTINCT FROM t.notes
    UNION ALL
    SELECT order_id, 'last_modified', s.last_modified::VARCHAR, t.last_modified::VARCHAR,
           false, date_trunc('day', s.last_modified) = t.last_modified
    FROM src_orders s JOIN tgt_orders t USING (order_id)
    WHERE s.last_modified IS DISTINCT FROM t.last_modified
)
SELECT column_name,
       CASE WHEN concat(original, copied) = '' THEN 'empty_vs_null'
            WHEN copied IS NULL THEN 'null_introduced'
            WHEN original IS NULL THEN 'null_filled'
            WHEN is_rounded THEN 'rounding'
            WHEN is_midnight THEN 'time_dropped'
            WHEN column_name NOT IN ('order_status', 'notes') THEN 'other'
            WHEN rtrim(original, ' ') = rtrim(copied, ' ') THEN 'trailing_spaces'
            WHEN starts_with(original, copied) THEN 'truncation'
            WHEN regexp_replace(original, '[^\x00-\x7F]', '?', 'g') = copied THEN 'encoding'
            ELSE 'other' END AS cause,
       count(*) AS cells, min(order_id) AS example_order_id
FROM differing
GROUP BY ALL
