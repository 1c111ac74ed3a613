WITH newest AS (
    SELECT m.schema_name, upper(source_table) AS table_key, upper(source_column) AS column_key,
           approved, required,
           regexp_replace(replace(replace(final_type, ',0)', ')'), 'INTEGER', 'INT'),
                          '(TIME2?|OFFSET)\(7\)', '\1') AS new_type,
           '[' || replace(m.schema_name, ']', ']]') || '].['
               || replace(trim(m.target_table, ' '), ']', ']]') || ']' AS new_table,
           '[' || replace(trim(m.target_column, ' '), ']', ']]') || ']' AS new_column
    FROM column_mappings m
    LEFT JOIN <planned_columns.sql> p
        ON p.schema_name = m.schema_name AND p.table_key = upper(trim(m.target_table, ' '))
        AND p.column_key = upper(trim(m.target_column, ' '))
    QUALIFY m.mapping_id = max(m.mapping_id)
        OVER (PARTITION BY m.schema_name, upper(source_table), upper(source_column))
),
entries AS (
    SELECT schema_name, table_name, column_name, entry_id, k.constraint_name,
           if(k.constraint_type = 'P', 'primary_key', 'foreign_key') AS kind,
           coalesce(k.key_position, ordinal_position) AS place,
           if(k.constraint_type = 'R', upper(k.referenced_table), NULL) AS parent_table,
           if(k.constraint_type = 'R', upper(k.referenced_column), NULL) AS parent_column
    FROM (SELECT *, unnest(key_refs) AS k FROM catalog_columns WHERE db_side = 'source')
    WHERE k.constraint_type IN ('P', 'R')
    UNION ALL
    SELECT schema_name, table_name, column_name, entry_id, name, 'index', ordinal_position,
           NULL, NULL
    FROM (SELECT *, unnest(index_names) AS name FROM catalog_columns WHERE db_side = 'source')
    WHERE list_contains([k.constraint_name FOR k IN key_refs IF k.constraint_type = 'P'], name)
        IS NOT TRUE
),
members AS (
    FROM entries
    WHERE constraint_name IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY schema_name, upper(table_name), kind, constraint_name, upper(column_name)
        ORDER BY place, entry_id, parent_table NULLS FIRST, parent_column NULLS FIRST)
),
drafts AS (
    SELECT m.schema_name, upper(table_name) AS source_table, kind, constraint_name,
           CASE WHEN count(own.new_column) < count(*) THEN 'unmapped_column'
                WHEN kind = 'foreign_key' AND count(parent.new_column) < count(*)
                    THEN 'unmapped_parent'
                WHEN count(DISTINCT upper(own.new_table)) > 1
                    OR count(DISTINCT upper(parent.new_table)) > 1 THEN 'several_tables'
                WHEN bool_or(regexp_full_match(
                    own.new_type, '.*\(MAX\)|N?TEXT|IMAGE|XML|GEOGRAPHY|GEOMETRY') IS NOT FALSE)
                    THEN 'unindexable_type'
                WHEN kind = 'primary_key' AND bool_or(NOT own.required) THEN 'nullable_key'
                WHEN bool_or(own.new_type <> parent.new_type) THEN 'type_mismatch' END AS obstacle,
           '[' || replace(constraint_name, ']', ']]') || ']' AS quoted,
           first(own.new_table ORDER BY place, entry_id) AS own_table,
           ' (' || string_agg(own.new_column, ', ' ORDER BY place, entry_id) || ')' AS own_columns,
           first(parent.new_table ORDER BY place, entry_id) || ' ('
               || string_agg(parent.new_column, ', ' ORDER BY place, entry_id) || ')' AS referenced
    FROM members m
    LEFT JOIN newest own
        ON own.approved AND own.schema_name = m.schema_name
        AND own.table_key = upper(table_name) AND own.column_key = upper(column_name)
    LEFT JOIN newest parent
        ON parent.approved AND parent.schema_name = m.schema_name
        AND parent.table_key = parent_table AND parent.column_key = parent_column
    GROUP BY m.schema_name, source_table, kind, constraint_name
),
judged AS (
    SELECT * REPLACE (coalesce(obstacle, if(kind = 'foreign_key' AND NOT EXISTS (
        FROM drafts k
        WHERE k.kind = 'primary_key' AND k.obstacle IS NULL AND k.schema_name = d.schema_name
            AND upper(k.own_table || k.own_columns) = upper(d.referenced)
    ), 'parent_not_a_key', NULL)) AS obstacle)
    FROM drafts d
)
SELECT schema_name, source_table AS table_name, kind, constraint_name, obstacle,
       CASE WHEN obstacle IS NOT NULL THEN NULL
            WHEN kind = 'index' THEN 'CREATE INDEX ' || quoted || ' ON ' || own_table || own_columns
            ELSE 'ALTER TABLE ' || own_table || ' ADD CONSTRAINT ' || quoted
                || if(kind = 'primary_key', ' PRIMARY KEY' || own_columns,
                      ' FOREIGN KEY' || own_columns || ' REFERENCES ' || referenced)
       END || ';' AS statement
FROM judged
