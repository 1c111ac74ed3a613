WITH planned AS (
    SELECT schema_name, upper(trim(target_table, ' ')) AS table_key,
           upper(trim(target_column, ' ')) AS column_key, mapping_id, is_nullable,
           replace(upper(target_type), ' ', '') AS compact, split_part(compact, '(', 1) AS base,
           string_split(regexp_extract(compact, '\(([^)]*)\)', 1), ',') AS sizes
    FROM column_mappings
    WHERE approved
    QUALIFY mapping_id = max(mapping_id) OVER (PARTITION BY schema_name, table_key, column_key)
),
actual AS (
    SELECT *, upper(trim(table_name, ' ')) AS table_key,
           upper(trim(column_name, ' ')) AS column_key,
           split_part(replace(upper(data_type), ' ', ''), '(', 1) AS base
    FROM catalog_columns
    WHERE db_side = 'target'
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY schema_name, table_key, column_key)
),
shared AS (
    SELECT schema_name, table_key FROM planned INTERSECT SELECT schema_name, table_key FROM actual
),
findings AS (
    SELECT schema_name, table_key, column_key,
           CASE WHEN entry_id IS NULL THEN 'missing_column'
                WHEN mapping_id IS NULL THEN 'extra_column'
                WHEN compact IS NULL OR p.base <> a.base THEN 'type_differs'
                WHEN contains(compact, '(') AND regexp_matches(p.base, 'CHAR|BINARY')
                 AND (if(sizes[1] = 'MAX', -1, TRY_CAST(sizes[1] AS BIGINT)) = data_length)
                     IS NOT TRUE THEN 'size_differs'
                WHEN contains(compact, '(') AND p.base IN ('DECIMAL', 'NUMERIC')
                 AND (TRY_CAST(sizes[1] AS BIGINT) = data_precision
                      AND TRY_CAST(coalesce(sizes[2], '0') AS BIGINT) = data_scale)
                     IS NOT TRUE THEN 'size_differs'
                WHEN upper(p.is_nullable[1]) <> upper(a.is_nullable[1]) THEN 'nullability_differs'
           END AS finding
    FROM planned p FULL JOIN actual a USING (schema_name, table_key, column_key)
)
SELECT schema_name, table_key AS table_name, column_key AS column_name, finding
FROM findings JOIN shared USING (schema_name, table_key)
WHERE finding IS NOT NULL
