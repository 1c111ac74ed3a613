WITH loadable AS (
    SELECT order_id, customer_id, product_id, order_date, quantity,
           CAST(round(total_amount, 2) AS DECIMAL(10, 2)) AS total_amount,
           order_status, notes, last_modified, sales_channel
    FROM (SELECT DISTINCT * FROM order_deltas)
    WHERE (abs(round(total_amount, 2)) > 99999999.99 OR length(notes) > 200) IS NOT TRUE
)
SELECT *, CAST(NULL AS VARCHAR) AS sales_channel, 'existing' AS origin FROM tgt_orders
UNION ALL BY NAME
SELECT *, 'appended' AS origin FROM loadable
