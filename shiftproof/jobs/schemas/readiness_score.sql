WITH newest AS (
    SELECT schema_name, upper(source_table) AS table_key, upper(source_column) AS column_key,
           review_status = 'Compatible' AND risk = 'Low' AS is_safe
    FROM column_mappings
    QUALIFY mapping_id = max(mapping_id) OVER (PARTITION BY schema_name, table_key, column_key)
),
checks AS (
    SELECT c.schema_name, upper(c.table_name) AS table_name,
           bool_and(is_safe IS TRUE) AS types_ok,
           bool_and(NOT regexp_matches(upper(data_type), 'NUMBER|DECIMAL|NUMERIC|FLOAT')
                    OR data_precision IS NOT NULL AND data_scale IS NOT NULL) AS precision_ok,
           bool_and(NOT regexp_matches(upper(data_type), 'CHAR|RAW|BINARY')
                    OR data_length IS NOT NULL) AS length_ok,
           bool_and(is_nullable IS NOT NULL) AS nullable_ok,
           if(count(key_refs) > 0, 15, 0) + if(count(index_names) > 0, 5, 0) AS collected
    FROM catalog_columns c
    LEFT JOIN newest m ON m.schema_name = c.schema_name AND table_key = upper(c.table_name)
                      AND column_key = upper(column_name)
    WHERE db_side = 'source'
    GROUP BY ALL
)
SELECT * EXCLUDE (collected),
       round(100 * (40 * types_ok::INTEGER + 20 * precision_ok::INTEGER + 10 * length_ok::INTEGER
                    + 10 * nullable_ok::INTEGER + collected) / (80 + collected), 2)::DECIMAL(5, 2)
           AS score,
       CASE WHEN score >= 90 THEN 'Compatible'
            WHEN score >= 70 THEN 'Review'
            ELSE 'High Risk' END AS status
FROM checks
