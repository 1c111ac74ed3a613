WITH newest AS (
    FROM column_mappings
    QUALIFY mapping_id = max(mapping_id)
        OVER (PARTITION BY schema_name, upper(source_table), upper(source_column))
),
mapped AS (
    SELECT schema_name, count(DISTINCT upper(source_table)) AS n_tables,
           count(*) FILTER (approved) AS n_approved,
           count(*) FILTER (approved IS NOT TRUE) AS n_pending,
           count(*) FILTER (upper(trim(risk, ' ')) = 'HIGH') AS n_high,
           count(*) FILTER (upper(trim(risk, ' ')) = 'MEDIUM') AS n_medium
    FROM newest
    GROUP BY schema_name
),
code AS (
    SELECT schema_name, count(*) AS n_objects, count(*) FILTER (approved) AS n_accepted,
           count(*) FILTER (deploy_status = 'deployed') AS n_deployed
    FROM code_objects
    WHERE db_side = 'source'
    GROUP BY schema_name
),
latest AS (
    SELECT schema_name, run_id,
           CASE WHEN len(warning_texts) > 0
                  OR len([1 FOR c IN check_results IF c.status IS DISTINCT FROM 'PASS']) > 0
                    THEN 'VALIDATION_FAILED'
                WHEN len(check_results) > 0 THEN 'COMPLETE'
                ELSE 'AWAITING_VALIDATION' END AS outcome
    FROM run_reports
    QUALIFY 1 = row_number() OVER (PARTITION BY schema_name ORDER BY started_at DESC, run_id DESC)
)
SELECT schema_name, coalesce(n_tables, 0) AS mapped_tables,
       coalesce(n_approved, 0) AS approved_columns, coalesce(n_pending, 0) AS pending_columns,
       coalesce(n_high, 0) AS high_risk_columns, coalesce(n_medium, 0) AS medium_risk_columns,
       coalesce(n_objects, 0) AS code_objects, coalesce(n_accepted, 0) AS approved_objects,
       coalesce(n_deployed, 0) AS deployed_objects, run_id AS latest_run_id,
       coalesce(outcome, 'IN_PROGRESS') AS status
FROM mapped FULL JOIN code USING (schema_name) FULL JOIN latest USING (schema_name)
