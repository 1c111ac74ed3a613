WITH placed AS (
    SELECT order_id, min(order_id) OVER () AS low, (order_id - low) // 50000 AS k FROM tgt_orders
)
SELECT coalesce(k, -1) AS range_no, low + 50000 * k AS range_start,
       low + 50000 * (k + 1) AS range_end,
       count(*) AS row_count, min(order_id) AS min_key, max(order_id) AS max_key
FROM placed
GROUP BY k, low
