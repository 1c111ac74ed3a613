WITH newest AS (
    SELECT schema_name, upper(source_table) AS table_name, upper(source_column) AS column_name,
           mapping_id, approved IS NOT TRUE AS pending, upper(trim(risk, ' ')) AS level,
           replace(upper(source_type), ' ', '') AS s, replace(upper(target_type), ' ', '') AS t
    FROM column_mappings
    QUALIFY mapping_id = max(mapping_id) OVER (PARTITION BY schema_name, table_name, column_name)
),
judged AS (
    SELECT *, split_part(s, '(', 1) AS s_base, split_part(t, '(', 1) AS t_base,
           regexp_extract_all(regexp_extract(s, '\([^)]*\)'), '-?[0-9]+')::HUGEINT[] AS s_sizes,
           regexp_extract_all(regexp_extract(t, '\([^)]*\)'), '-?[0-9]+')::HUGEINT[] AS t_sizes,
           t_base IN ('INT', 'BIGINT', 'SMALLINT', 'TINYINT') AS to_integer,
           s_base IN ('NUMBER', 'DECIMAL', 'NUMERIC')
               AND (to_integer OR t_base IN ('DECIMAL', 'NUMERIC', 'FLOAT', 'REAL'))
               AND (s_sizes[1] IS NULL OR s_sizes[1] > t_sizes[1] OR s_sizes[2] > 0 AND to_integer)
           OR s_base LIKE '%CHAR%' AND t_base LIKE '%CHAR%' AND s_sizes[1] > t_sizes[1] AS narrows
    FROM newest JOIN <creatable_types.sql> USING (mapping_id)
),
source_columns AS (
    SELECT * REPLACE (upper(table_name) AS table_name, upper(column_name) AS column_name)
    FROM catalog_columns JOIN (SELECT entry_id, risk FROM <generate_mappings.sql>) USING (entry_id)
)
SELECT entry_id, schema_name, table_name, column_name, mapping_id,
       concat_ws(',',
           CASE WHEN is_nullable IS NULL
                  OR data_length IS NULL AND regexp_full_match(
                      upper(data_type), ' *(N?VARCHAR2?|N?CHAR|RAW|(VAR)?BINARY) *(\(.*\))? *')
                THEN 'incomplete_metadata' END,
           CASE WHEN mapping_id IS NULL THEN 'unmapped' END,
           CASE WHEN mapping_id IS NOT NULL AND coalesce(t, '') = '' THEN 'no_target_type' END,
           CASE WHEN mapping_id IS NOT NULL AND new_type IS NULL THEN 'unsupported_type' END,
           CASE WHEN pending AND (level = 'HIGH' OR risk = 'High') THEN 'unapproved_high_risk' END,
           CASE WHEN pending AND narrows THEN 'unapproved_narrowing' END) AS blockers
FROM source_columns LEFT JOIN judged USING (schema_name, table_name, column_name)
WHERE blockers <> ''
