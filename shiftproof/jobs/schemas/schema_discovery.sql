WITH source_columns AS (
    SELECT *, [k.key_position FOR k IN key_refs IF k.constraint_type = 'P'] AS positions,
           [k.constraint_name FOR k IN key_refs IF k.constraint_type = 'R'] AS foreign_names
    FROM catalog_columns
    WHERE db_side = 'source'
),
inventory AS (
    SELECT schema_name, table_name, count(*) AS column_count,
           list(column_name ORDER BY list_min(positions) NULLS LAST, entry_id)
               FILTER (len(positions) > 0) AS declared,
           coalesce(
               list(column_name ORDER BY ordinal_position, entry_id)
                   FILTER (upper(column_name) = 'ID' OR ends_with(upper(column_name), '_ID')),
               [first(column_name ORDER BY ordinal_position, entry_id)]) AS guessed,
           list_unique(flatten(list(foreign_names)))::BIGINT AS foreign_keys,
           list_unique(flatten(list(index_names)))::BIGINT AS index_count
    FROM source_columns
    GROUP BY schema_name, table_name
)
SELECT schema_name, table_name, column_count,
       array_to_string([n FOR n, i IN declared IF list_position(declared, n) = i], ',')
           AS primary_key,
       array_to_string([n FOR n, i IN guessed IF list_position(guessed, n) = i], ',')
           AS guessed_key,
       foreign_keys, index_count
FROM inventory
