WITH scenarios (scenario, bootstrapped, stored_mark) AS (
    SELECT 'filled_no_mark', EXISTS (FROM tgt_orders), 0
    UNION ALL SELECT 'empty_no_mark', false, 0
    UNION ALL SELECT 'filled_with_mark', false, 9000000000
),
starts AS (
    SELECT scenario, bootstrapped,
           if(bootstrapped, (SELECT coalesce(max(row_scn), 0) FROM src_orders), stored_mark)
               AS start_scn
    FROM scenarios
)
SELECT scenario, bootstrapped, start_scn, count(row_scn) AS delta_rows,
       coalesce(max(row_scn), start_scn) AS new_scn
FROM starts LEFT JOIN src_orders ON row_scn > start_scn
GROUP BY scenario, bootstrapped, start_scn
