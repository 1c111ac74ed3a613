WITH newest AS (
    FROM column_mappings
    QUALIFY mapping_id = max(mapping_id)
        OVER (PARTITION BY schema_name, source_table, source_column)
),
needed AS (
    SELECT *, upper(trim(target_table, ' ')) AS table_key,
           upper(trim(target_column, ' ')) AS column_key
    FROM newest JOIN <creatable_types.sql> USING (mapping_id)
    WHERE approved
    QUALIFY mapping_id = max(mapping_id) OVER (PARTITION BY schema_name, table_key, column_key)
),
actual AS (
    SELECT *, upper(trim(table_name, ' ')) AS table_key, upper(trim(column_name, ' ')) AS column_key,
           trim(regexp_replace(upper(data_type), '\([^)]*\)', '', 'g'), ' ') AS base
    FROM catalog_columns
    WHERE db_side = 'target'
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY schema_name, table_key, column_key)
)
SELECT schema_name, table_key, column_key, mapping_id, target_table, target_column,
       entry_id IS NULL AS is_missing,
       table_exists IS NULL AS is_new,
       if(is_missing, new_type, concat(base, '(' || CASE
           WHEN base IN ('DECIMAL', 'NUMERIC') THEN data_precision || ',' || coalesce(data_scale, 0)
           WHEN base IN ('NVARCHAR', 'VARCHAR', 'VARBINARY') AND data_length = -1 THEN 'MAX'
           WHEN base LIKE '%CHAR' OR base LIKE '%BINARY' THEN data_length::TEXT END || ')'))
           AS final_type,
       if(is_new,
          (upper(trim(n.is_nullable, ' ')) IN ('N', 'NO')) IS TRUE OR EXISTS (
              FROM catalog_columns s
              WHERE s.db_side = 'source' AND s.schema_name = n.schema_name
                  AND upper(s.table_name) = upper(source_table)
                  AND upper(s.column_name) = upper(source_column)
                  AND list_contains([k.constraint_type FOR k IN s.key_refs], 'P')),
          (upper(trim(a.is_nullable, ' ')) IN ('N', 'NO')) IS TRUE) AS required
FROM needed n LEFT JOIN actual a USING (schema_name, table_key, column_key)
LEFT JOIN (SELECT DISTINCT schema_name, table_key, true AS table_exists FROM actual)
    USING (schema_name, table_key)
