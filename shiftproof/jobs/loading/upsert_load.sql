WITH loadable AS (
    SELECT order_id, customer_id, product_id, order_date, quantity,
           CAST(round(total_amount, 2) AS DECIMAL(10, 2)) AS total_amount,
           order_status, notes, last_modified
    FROM src_orders
    WHERE (abs(round(total_amount, 2)) > 99999999.99 OR length(notes) > 200) IS NOT TRUE
)
SELECT s.*, t.load_batch, 'updated' AS row_action FROM loadable s JOIN tgt_orders t USING (order_id)
UNION ALL
SELECT *, NULL, 'inserted' FROM loadable ANTI JOIN tgt_orders USING (order_id)
UNION ALL
SELECT *, 'kept' FROM tgt_orders ANTI JOIN loadable USING (order_id)
