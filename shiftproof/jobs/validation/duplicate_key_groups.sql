SELECT order_id, count(*) AS copies,
       count(DISTINCT (customer_id, product_id, order_date, quantity, total_amount, order_status,
                       notes, last_modified)) AS versions,
       versions > 1 AS conflicting
FROM tgt_orders
GROUP BY order_id
HAVING copies > 1
