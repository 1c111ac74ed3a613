WITH entries AS (
    SELECT run_id, schema_name, started_at, unnest(table_metrics) AS m FROM run_reports
    UNION ALL BY NAME
    SELECT run_id, schema_name, started_at, unnest(check_results) AS c FROM run_reports
),
flags AS (
    SELECT run_id, schema_name, started_at,
           upper(trim(coalesce(m.source_table, c.table_name), ' ')) AS table_name,
           count(m.error_text) > 0 AS copy_failed,
           count(*) FILTER (m.failed_rows > 0) > 0 AS rows_rejected,
           count(*) FILTER (c.status IS DISTINCT FROM 'PASS'
                            AND c.check_name LIKE 'Row Count Match%') > 0 AS count_mismatch,
           count(*) FILTER (c.status IS DISTINCT FROM 'PASS'
                            AND c.check_name LIKE 'Checksum Match%') > 0 AS checksum_mismatch
    FROM entries
    WHERE table_name NOT IN ('', '_SUMMARY')
    GROUP BY ALL
),
rated AS (
    SELECT *, copy_failed OR rows_rejected OR count_mismatch OR checksum_mismatch AS troubled
    FROM flags
)
SELECT * EXCLUDE (schema_name, started_at, troubled),
       bool_or(NOT troubled) OVER (PARTITION BY schema_name, table_name
                                   ORDER BY started_at DESC, run_id DESC) AS mended
FROM rated
QUALIFY troubled
