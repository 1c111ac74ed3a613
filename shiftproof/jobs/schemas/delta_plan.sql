WITH counts AS (
    SELECT db_side, schema_name, upper(trim(table_name, ' ')) AS name,
           if(max(table_rows) >= 0, max(table_rows), NULL) AS n
    FROM catalog_columns
    GROUP BY ALL
),
renames AS (
    SELECT schema_name, upper(trim(source_table, ' ')) AS name,
           upper(trim(arg_max(target_table, mapping_id), ' ')) AS renamed
    FROM column_mappings
    GROUP BY ALL
)
SELECT s.schema_name, s.name AS table_name, coalesce(renamed, s.name) AS target_table,
       s.n AS source_rows, if(t.name IS NULL, 0, t.n) AS target_rows,
       greatest(source_rows - target_rows, 0) AS delta_rows,
       CASE WHEN source_rows IS NULL OR target_rows IS NULL THEN 'blocked'
            WHEN target_rows = 0 AND source_rows > 0 THEN 'new'
            WHEN source_rows > target_rows THEN 'changed'
            WHEN source_rows < target_rows THEN 'target_ahead'
            ELSE 'unchanged' END AS delta_state,
       CASE delta_state WHEN 'new' THEN 'Create + full load'
                        WHEN 'changed' THEN 'Merge delta'
                        WHEN 'unchanged' THEN 'Skip'
                        ELSE 'Review required' END AS next_action
FROM counts s
LEFT JOIN renames r ON r.schema_name = s.schema_name AND r.name = s.name
LEFT JOIN counts t
  ON t.db_side = 'target' AND t.schema_name = s.schema_name AND t.name = coalesce(renamed, s.name)
WHERE s.db_side = 'source'
