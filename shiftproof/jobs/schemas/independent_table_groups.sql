WITH RECURSIVE source_tables AS (
    SELECT schema_name, upper(table_name) AS name, greatest(max(table_rows), 0) AS n,
           flatten(list([upper(k.referenced_table) FOR k IN key_refs IF k.constraint_type = 'R']))
               AS parents
    FROM catalog_columns
    WHERE db_side = 'source'
    GROUP BY ALL
),
links AS (
    SELECT DISTINCT c.*
    FROM (SELECT schema_name, name, unnest(parents) AS parent FROM source_tables) c
    JOIN source_tables p ON p.schema_name = c.schema_name AND p.name = c.parent
),
both_ways AS (FROM links UNION SELECT schema_name, parent, name FROM links),
reach AS (
    SELECT schema_name, name, name AS reached FROM source_tables
    UNION
    SELECT r.schema_name, r.name, l.parent
    FROM reach r JOIN both_ways l ON l.schema_name = r.schema_name AND l.name = r.reached
)
SELECT r.schema_name, r.name AS table_name, min(reached) AS set_name, count(*) AS set_tables,
       sum(n)::BIGINT AS set_rows
FROM reach r JOIN source_tables t ON t.schema_name = r.schema_name AND t.name = r.reached
GROUP BY ALL
