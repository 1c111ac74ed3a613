SELECT order_id, customer_id, load_batch,
       customer_id IN (SELECT customer_id FROM src_customers) AS customer_in_source
FROM tgt_orders ANTI JOIN tgt_customers USING (customer_id)
WHERE customer_id IS NOT NULL
