WITH newest AS (
    FROM column_mappings
    QUALIFY mapping_id = max(mapping_id)
        OVER (PARTITION BY schema_name, source_table, source_column)
),
needed AS (
    SELECT DISTINCT schema_name, upper(trim(target_table, ' ')) AS table_key,
           upper(trim(target_column, ' ')) AS column_key
    FROM newest
    WHERE approved
),
actual AS (
    SELECT schema_name, upper(trim(table_name, ' ')) AS table_key,
           list(upper(trim(column_name, ' '))) AS present
    FROM catalog_columns
    WHERE db_side = 'target'
    GROUP BY ALL
),
compared AS (
    SELECT *, list_contains(present, column_key) IS NOT TRUE AS lacking
    FROM needed LEFT JOIN actual USING (schema_name, table_key)
)
SELECT schema_name, table_key AS target_table,
       CASE WHEN count(present) = 0 THEN 'create' WHEN bool_or(lacking) THEN 'alter'
            ELSE 'no_change' END AS ddl_action,
       count(*) AS needed_columns,
       coalesce(string_agg(column_key, ',' ORDER BY column_key) FILTER (lacking), '') AS new_columns
FROM compared
GROUP BY schema_name, table_key
