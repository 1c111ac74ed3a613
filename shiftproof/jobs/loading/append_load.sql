WITH loadable AS (
    SELECT order_id, customer_id, product_id, order_date, quantity,
           CAST(round(total_amount, 2) AS DECIMAL(10, 2)) AS total_amount,
           order_status, notes, last_modified, change_id
    FROM order_deltas
    WHERE (abs(round(total_amount, 2)) > 99999999.99 OR length(notes) > 200) IS NOT TRUE
),
earliest AS (
    SELECT * EXCLUDE (change_id) FROM loadable
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_id) = 1
)
SELECT *, 'kept' AS row_action FROM tgt_orders
UNION ALL
SELECT *, NULL, 'inserted' FROM earliest ANTI JOIN tgt_orders USING (order_id)
