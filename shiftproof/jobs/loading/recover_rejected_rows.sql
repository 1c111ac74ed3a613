WITH rounded AS (
    SELECT * EXCLUDE (row_scn) REPLACE (round(total_amount, 2)::DECIMAL(18, 2) AS total_amount)
    FROM src_orders
)
SELECT order_id, customer_id, product_id, order_date, quantity, total_amount, order_status, notes,
       last_modified,
       if(abs(total_amount) >= 100000000 OR length(notes) > 200, 'recovered', 'first_load')
           AS row_origin,
       greatest(max(length(notes)) OVER (), 200) AS notes_length,
       greatest(max(length(abs(total_amount)::TEXT)) OVER () - 1, 10) AS amount_precision
FROM rounded
