SELECT load_mode, count(*) AS samples,
       if(count(DISTINCT m.rows_read) > 1, regr_intercept(m.duration_sec, m.rows_read), NULL)
           AS fixed_sec,
       if(count(DISTINCT m.rows_read) > 1, regr_slope(m.duration_sec, m.rows_read), NULL)
           AS sec_per_row,
       fixed_sec + sec_per_row * 1000000 AS million_rows_sec
FROM (SELECT load_mode, unnest(table_metrics) AS m FROM run_reports)
WHERE m.error_text IS NULL AND m.rows_read IS NOT NULL
  AND isfinite(m.duration_sec) AND m.duration_sec > 0
GROUP BY load_mode
