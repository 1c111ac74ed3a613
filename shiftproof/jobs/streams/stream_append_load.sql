SELECT DISTINCT change_id,
       if(order_id IS NULL OR length(notes) > 200 OR abs(round(total_amount, 2)) > 99999999.99,
          'quarantine', 'landed') AS destination,
       order_id, row_scn, CAST(landed_at AS DATE) AS landed_on
FROM order_deltas
