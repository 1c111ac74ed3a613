WITH drafts AS (
    SELECT schema_name, table_key, is_new, bool_or(final_type IS NULL) AS unsupported,
           bool_or(is_missing) AS grows,
           '[' || replace(schema_name, ']', ']]') || '].['
               || replace(trim(arg_max(target_table, mapping_id), ' '), ']', ']]') || ']' AS quoted,
           string_agg(
               '[' || replace(trim(target_column, ' '), ']', ']]') || '] ' || final_type
               || if(required, ' NOT NULL', ' NULL'),
               e',\n    ' ORDER BY mapping_id
           ) FILTER (is_missing) AS definitions
    FROM <planned_columns.sql>
    GROUP BY schema_name, table_key, is_new
)
SELECT schema_name, table_key AS target_table,
       CASE WHEN is_new THEN 'create' WHEN grows THEN 'alter' ELSE 'no_change' END AS ddl_action,
       if(unsupported, 'unsupported_type', NULL) AS obstacle,
       CASE WHEN unsupported THEN NULL
            WHEN is_new THEN 'CREATE TABLE ' || quoted || e' (\n    ' || definitions || e'\n);'
            ELSE 'ALTER TABLE ' || quoted || e' ADD\n    ' || definitions || ';' END AS statement
FROM drafts
