WITH steps AS (
    SELECT *, coalesce(if(db_side = 'source', draft_text, code_text), '') AS given,
           regexp_replace(given, '--[^\n]*', ' ', 'g') AS no_line_comments,
           upper(regexp_replace(no_line_comments, '(?s)/\*.*?\*/', ' ', 'g')) AS no_comments,
           regexp_replace(no_comments, '\b(CREATE\s+OR\s+ALTER|ALTER|CREATE)\s+PROC(EDURE)?\b',
                          'CREATE PROCEDURE', 'g') AS headed,
           regexp_replace(regexp_replace(headed, '[\[\]]', '', 'g'), '\bDBO\.', '', 'g') AS bare,
           trim(regexp_replace(bare, '[\s\v]+', ' ', 'g'), ' ') AS normalised
    FROM code_objects
),
deployed AS (
    FROM steps
    WHERE db_side = 'target'
    QUALIFY row_number() OVER (PARTITION BY schema_name, upper(object_name)
                               ORDER BY last_ddl_time DESC, object_id DESC) = 1
)
SELECT s.object_id, t.object_id AS target_object_id,
       CASE WHEN t.object_id IS NULL THEN 'create'
            WHEN s.given <> '' AND s.normalised = t.normalised THEN 'no_change'
            ELSE 'alter' END AS ddl_action
FROM steps s
LEFT JOIN deployed t
  ON s.schema_name = t.schema_name AND upper(s.object_name) = upper(t.object_name)
WHERE s.db_side = 'source'
