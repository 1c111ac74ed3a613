WITH metrics AS (
    SELECT run_id, sum(m.rows_read) AS total_read,
           sum(coalesce(m.rows_written, 0) + coalesce(m.rows_updated, 0)) AS total_loaded,
           sum(m.failed_rows) AS total_rejected
    FROM (SELECT run_id, unnest(table_metrics) AS m FROM run_reports)
    GROUP BY run_id
),
entries AS (
    SELECT run_id, c.status IS DISTINCT FROM 'PASS' AS failed,
           nullif(nullif(upper(trim(c.table_name, ' ')), ''), '_SUMMARY') AS table_name
    FROM (SELECT run_id, unnest(check_results) AS c FROM run_reports)
),
checks AS (
    SELECT run_id, count(*) FILTER (NOT failed) AS passes, count(*) FILTER (failed) AS failures,
           count(DISTINCT table_name) AS checked,
           count(DISTINCT table_name) FILTER (failed) AS troubled
    FROM entries
    GROUP BY run_id
)
SELECT run_id, coalesce(total_read, 0)::BIGINT AS rows_read,
       coalesce(total_loaded, 0)::BIGINT AS rows_loaded,
       coalesce(total_rejected, 0)::BIGINT AS rejected_rows,
       coalesce(passes, 0) AS checks_passed,
       coalesce(failures, 0) + if(len(warning_texts) > 0, 1, 0) AS checks_failed,
       coalesce(checked - troubled, 0) AS tables_passed,
       coalesce(troubled, 0) AS tables_with_issues,
       CASE WHEN checks_failed > 0 THEN 'FAIL'
            WHEN checks_passed = 0 THEN 'NOT_VALIDATED'
            ELSE 'PASS' END AS verdict
FROM run_reports LEFT JOIN metrics USING (run_id) LEFT JOIN checks USING (run_id)
