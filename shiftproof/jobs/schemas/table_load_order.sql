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
reach AS (
    SELECT schema_name, name, name AS reached FROM source_tables
    UNION
    SELECT r.schema_name, r.name, l.parent
    FROM reach r JOIN links l ON l.schema_name = r.schema_name AND l.name = r.reached
),
grouped AS (
    SELECT schema_name, name, min(reached) AS load_group, count(*) AS group_size
    FROM (FROM reach INTERSECT SELECT schema_name, reached, name FROM reach)
    GROUP BY ALL
),
group_links AS (
    SELECT l.schema_name, c.load_group, p.load_group AS parent_group
    FROM links l
    JOIN grouped c ON c.schema_name = l.schema_name AND c.name = l.name
    JOIN grouped p ON p.schema_name = l.schema_name AND p.name = l.parent
),
waves AS (
    SELECT schema_name, load_group, 1 AS wave FROM grouped
    UNION
    SELECT l.schema_name, l.load_group, wave + 1
    FROM waves w
    JOIN group_links l ON l.schema_name = w.schema_name AND l.parent_group = w.load_group
    WHERE l.load_group <> l.parent_group
)
SELECT schema_name, name AS table_name, load_group, group_size, max(wave) AS wave,
       (schema_name, load_group, load_group) IN (FROM group_links) AS defer_constraints
FROM grouped JOIN waves USING (schema_name, load_group)
GROUP BY schema_name, name, load_group, group_size
