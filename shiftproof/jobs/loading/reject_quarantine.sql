SELECT 'orders' AS table_name, change_id, order_id, total_amount, notes,
       concat_ws(',',
           CASE WHEN order_id IS NULL THEN 'order_id' END,
           CASE WHEN abs(round(total_amount, 2)) > 99999999.99 THEN 'total_amount' END,
           CASE WHEN length(notes) > 200 THEN 'notes' END) AS bad_columns
FROM order_deltas
WHERE bad_columns <> ''
