WITH RECURSIVE entries AS (
    SELECT *, unnest(table_metrics) AS m, generate_subscripts(table_metrics, 1) AS entry_no
    FROM run_reports
),
copies AS (
    SELECT schema_name, upper(trim(m.source_table, ' ')) AS source_table, started_at, load_mode, m,
           m.error_text IS NULL AS finished,
           row_number() OVER (PARTITION BY schema_name, source_table
                              ORDER BY started_at, run_id, entry_no) AS turn
    FROM entries
    WHERE source_table IS NOT NULL
),
replay AS (
    SELECT DISTINCT schema_name, source_table, 0::BIGINT AS turn,
           NULL::TIMESTAMP AS last_success_at, NULL::VARCHAR AS last_mode,
           NULL::BIGINT AS last_row_count, NULL::BIGINT AS last_scn,
           0::BIGINT AS last_failed_rows, NULL::VARCHAR AS last_status
    FROM copies
    UNION ALL
    SELECT c.schema_name, c.source_table, c.turn,
           if(finished, started_at, last_success_at),
           if(finished OR c.turn = 1, load_mode, last_mode),
           if(finished, coalesce(m.rows_written, 0) + coalesce(m.rows_updated, 0), last_row_count),
           if(finished, if(m.max_scn > 0, m.max_scn, coalesce(last_scn, 0)), last_scn),
           if(finished, coalesce(m.failed_rows, 0), last_failed_rows + 1),
           if(finished, if(m.failed_rows <> 0, 'PARTIAL', 'SUCCESS'), 'FAILED')
    FROM replay r
    JOIN copies c
      ON c.schema_name = r.schema_name AND c.source_table = r.source_table AND c.turn = r.turn + 1
)
SELECT * EXCLUDE (turn), if(last_failed_rows = 0, 'PASS', 'FAIL') AS rejected_rows_check
FROM replay
QUALIFY turn = max(turn) OVER (PARTITION BY schema_name, source_table)
