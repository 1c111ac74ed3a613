WITH loadable AS (
    SELECT order_id, customer_id, product_id, order_date, quantity,
           CAST(round(total_amount, 2) AS DECIMAL(10, 2)) AS total_amount,
           order_status, notes, last_modified
    FROM src_orders
    WHERE (abs(round(total_amount, 2)) > 99999999.99 OR length(notes) > 200) IS NOT TRUE
)
SELECT *, CAST(NULL AS INTEGER) AS load_batch FROM loadable
UNION ALL
SELECT * FROM tgt_orders WHERE NOT EXISTS (FROM src_orders)
