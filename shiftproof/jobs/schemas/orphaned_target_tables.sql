WITH newest AS (
    SELECT schema_name, upper(trim(source_table, ' ')) AS source_key,
           upper(trim(target_table, ' ')) AS target_key, approved
    FROM column_mappings
    QUALIFY mapping_id = max(mapping_id)
        OVER (PARTITION BY schema_name, source_table, source_column)
),
known AS (
    SELECT schema_name, db_side, upper(trim(table_name, ' ')) AS name, max(table_rows) AS counted
    FROM catalog_columns
    GROUP BY ALL
)
SELECT t.schema_name, t.name AS table_name,
       CASE WHEN count(target_key) = 0 THEN 'no_mapping' WHEN count(s.name) = 0 THEN 'source_gone'
            ELSE 'not_approved' END AS reason,
       if(t.counted >= 0, t.counted, NULL) AS target_rows
FROM known t
LEFT JOIN newest m ON m.schema_name = t.schema_name AND target_key = t.name
LEFT JOIN known s ON s.db_side = 'source' AND s.schema_name = t.schema_name AND s.name = source_key
WHERE t.db_side = 'target'
GROUP BY t.schema_name, t.name, t.counted
HAVING count(s.name) FILTER (approved) = 0
