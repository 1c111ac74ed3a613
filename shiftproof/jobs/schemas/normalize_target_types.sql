WITH parts AS (
    SELECT mapping_id, coalesce(trim(target_type, ' '), '') = '' AS derived,
           upper(if(derived, source_type, target_type)) AS proposed,
           [trim(regexp_replace(regexp_replace(t, '\([^)]*\)', '', 'g'), ' +', ' ', 'g'), ' ')
               FOR t IN [upper(source_type), proposed]] AS bases,
           replace(regexp_extract(proposed, '\([^)]*\)'), ' ', '') AS size
    FROM column_mappings
),
renamed AS (
    SELECT *, CASE bases[2] WHEN 'VARCHAR2' THEN 'NVARCHAR' WHEN 'NVARCHAR2' THEN 'NVARCHAR'
                  WHEN 'CHAR' THEN 'NCHAR' WHEN 'NUMBER' THEN 'DECIMAL' WHEN 'RAW' THEN 'VARBINARY'
                  WHEN 'DATE' THEN 'DATETIME2' ELSE bases[2] END AS name
    FROM parts
)
SELECT mapping_id,
       CASE WHEN bases[1] LIKE '%TIME ZONE' OR bases[2] LIKE '%TIME ZONE' THEN 'DATETIMEOFFSET(7)'
            WHEN list_contains(bases, 'TIMESTAMP') THEN 'DATETIME2(7)'
            WHEN bases[1] LIKE '%INTERVAL%' OR bases[2] LIKE '%INTERVAL%' THEN 'VARCHAR(50)'
            WHEN name IN ('CLOB', 'NCLOB', 'LONG') THEN 'NVARCHAR(MAX)'
            WHEN name IN ('BLOB', 'LONG RAW') THEN 'VARBINARY(MAX)'
            WHEN name = 'XMLTYPE' THEN 'XML'
            WHEN name = 'BINARY_FLOAT' THEN 'REAL'
            WHEN name = 'BINARY_DOUBLE' THEN 'FLOAT'
            WHEN name IN ('BFILE', 'ANYDATA') THEN NULL
            WHEN name IN ('NVARCHAR', 'NCHAR')
                AND try_cast(regexp_extract(size, '^\(([0-9]+)\)$', 1) AS DOUBLE) > 4000
                THEN 'NVARCHAR(MAX)'
            WHEN name IN ('DECIMAL', 'NUMERIC') AND size = '' AND bases[1] = 'NUMBER'
                THEN name || '(38,10)'
            ELSE name || size END AS normalized_type,
       derived
FROM renamed
