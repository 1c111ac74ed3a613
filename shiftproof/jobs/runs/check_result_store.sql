WITH latest AS (
    FROM run_reports
    WHERE len(check_results) > 0
    QUALIFY row_number() OVER (PARTITION BY schema_name ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT run_id, generate_subscripts(check_results, 1)::INTEGER AS entry_no, schema_name, started_at,
       unnest(check_results, recursive := true)
FROM latest
