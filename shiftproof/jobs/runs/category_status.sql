WITH checks AS (
    SELECT run_id, upper(trim(c.table_name, ' ')) AS table_name, c,
           c.status IS DISTINCT FROM 'PASS' AS failed
    FROM (SELECT run_id, unnest(check_results) AS c FROM run_reports)
    WHERE table_name NOT IN ('', '_SUMMARY')
)
SELECT run_id, table_name, coalesce(c.category, 'other') AS category,
       count(*) FILTER (NOT failed) AS checks_passed, count(*) FILTER (failed) AS checks_failed,
       if(bool_or(failed), 'FAIL', 'PASS') AS status
FROM checks
GROUP BY ALL
