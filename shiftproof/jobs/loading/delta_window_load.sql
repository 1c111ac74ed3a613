WITH loadable AS (
    SELECT order_id, customer_id, product_id, order_date, quantity,
           CAST(round(total_amount, 2) AS DECIMAL(10, 2)) AS total_amount,
           order_status, notes, last_modified
    FROM src_orders
    WHERE (abs(round(total_amount, 2)) > 99999999.99 OR length(notes) > 200) IS NOT TRUE
      AND last_modified > TIMESTAMP '2025-03-01'
),
added AS (
    SELECT *, NULL AS load_batch FROM loadable ANTI JOIN tgt_orders USING (order_id)
)
SELECT 'insert' AS write_action, * FROM tgt_orders
UNION ALL
SELECT 'insert', * FROM added
UNION ALL
SELECT 'upsert', * FROM added
UNION ALL
SELECT 'upsert', s.*, t.load_batch FROM loadable s JOIN tgt_orders t USING (order_id)
UNION ALL
SELECT 'upsert', * FROM tgt_orders ANTI JOIN loadable USING (order_id)
