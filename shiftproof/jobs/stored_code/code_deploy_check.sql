WITH approved_objects AS (
    SELECT *, EXISTS (FROM code_objects t
                      WHERE t.db_side = 'target' AND t.schema_name = s.schema_name
                        AND upper(t.object_name) = upper(s.object_name)) AS in_target
    FROM code_objects s
    WHERE db_side = 'source' AND approved
)
SELECT object_id, schema_name, object_name, in_target,
       CASE WHEN in_target THEN 'PASS'
            WHEN deploy_status = 'deployed' THEN 'FAIL'
            ELSE 'NOT_DEPLOYED' END AS status
FROM approved_objects
