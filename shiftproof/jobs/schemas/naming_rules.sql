WITH split AS (
    SELECT *,
           regexp_extract_all(regexp_replace(column_name, '([a-z0-9])([A-Z])', '\1_\2', 'g'),
                              '[^_ ]+') AS words,
           regexp_extract_all(regexp_replace(table_name, '([a-z0-9])([A-Z])', '\1_\2', 'g'),
                              '[^_ ]+') AS table_words
    FROM catalog_columns
    WHERE db_side = 'source' AND NOT ends_with(lower(column_name), '_tmp')
)
SELECT entry_id, 'mig_' || lower(array_to_string(table_words, '_')) AS target_table,
       column_name AS preserved_name, lower(column_name) AS lower_name,
       lower(array_to_string(words, '_')) AS snake_name,
       array_to_string([upper(word[1]) || lower(word[2:]) FOR word IN words], '') AS pascal_name,
       count(*) OVER (PARTITION BY schema_name, table_name, snake_name) > 1 AS collides
FROM split
