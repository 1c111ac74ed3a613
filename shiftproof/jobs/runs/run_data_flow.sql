WITH copies AS (
    SELECT run_id, check_results, unnest(table_metrics) AS m,
           generate_subscripts(table_metrics, 1)::INTEGER AS entry_no
    FROM run_reports
)
SELECT run_id, entry_no, m.source_table, m.target_table,
       coalesce(m.rows_read, 0) AS rows_read, coalesce(m.rows_written, 0) AS rows_written,
       coalesce(m.rows_updated, 0) AS rows_updated,
       coalesce(m.duplicates_skipped, 0) AS duplicates_skipped,
       coalesce(m.failed_rows, 0) AS failed_rows,
       (rows_written + rows_updated)
           / if(m.duration_sec >= 0.001 AND NOT isnan(m.duration_sec), m.duration_sec, 0.001)
           AS rows_per_sec,
       list_last([
           c.status FOR c IN check_results
           IF starts_with(c.check_name, 'Row Count Match')
           AND upper(trim(c.table_name, ' ')) = nullif(upper(trim(m.source_table, ' ')), '')
       ]) AS validation
FROM copies
