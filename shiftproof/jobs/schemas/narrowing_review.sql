WITH parsed AS (
    SELECT mapping_id,
           replace(upper(source_type), ' ', '') AS s, replace(upper(target_type), ' ', '') AS t,
           split_part(s, '(', 1) AS s_base, split_part(t, '(', 1) AS t_base,
           regexp_extract_all(regexp_extract(s, '\([^)]*\)'), '-?[0-9]+')::HUGEINT[] AS s_sizes,
           regexp_extract_all(regexp_extract(t, '\([^)]*\)'), '-?[0-9]+')::HUGEINT[] AS t_sizes,
           t_base IN ('INT', 'BIGINT', 'SMALLINT', 'TINYINT') AS to_integer,
           s_base IN ('NUMBER', 'DECIMAL', 'NUMERIC')
               AND (to_integer OR t_base IN ('DECIMAL', 'NUMERIC', 'FLOAT', 'REAL')) AS numbers
    FROM column_mappings
    WHERE target_type IS NOT NULL
)
SELECT mapping_id,
       concat_ws(',',
           CASE WHEN numbers AND s_sizes[1] IS NULL THEN 'unbounded' END,
           CASE WHEN numbers AND s_sizes[1] > t_sizes[1] THEN 'precision_loss' END,
           CASE WHEN numbers AND s_sizes[2] > 0 AND to_integer THEN 'fraction_loss' END,
           CASE WHEN s_base LIKE '%CHAR%' AND t_base LIKE '%CHAR%' AND s_sizes[1] > t_sizes[1]
                THEN 'truncation' END,
           CASE WHEN s LIKE '%TIMEZONE%' AND t NOT LIKE '%OFFSET%' THEN 'zone_loss' END) AS issues,
       if(issues = 'zone_loss', 'approve', 'reject') AS recommendation
FROM parsed
WHERE issues <> ''
