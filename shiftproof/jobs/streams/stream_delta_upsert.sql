WITH loadable AS (
    SELECT order_id, customer_id, product_id, order_date, quantity,
           CAST(round(total_amount, 2) AS DECIMAL(10, 2)) AS total_amount,
           order_status, notes, last_modified, row_scn, change_id
    FROM order_deltas
    WHERE (abs(round(total_amount, 2)) > 99999999.99 OR length(notes) > 200) IS NOT TRUE
      AND order_id IS NOT NULL
),
newest AS (
    SELECT * EXCLUDE (row_scn, change_id), row_scn AS applied_scn FROM loadable
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY row_scn DESC, change_id DESC) = 1
)
SELECT * FROM tgt_orders ANTI JOIN newest USING (order_id)
UNION ALL BY NAME
SELECT s.*, t.load_batch FROM newest s LEFT JOIN tgt_orders t USING (order_id)
