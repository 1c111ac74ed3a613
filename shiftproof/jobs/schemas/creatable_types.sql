WITH parts AS (
    SELECT mapping_id, regexp_replace(normalized_type, '([0-9])(BYTE|CHAR)\)', '\1)') AS t,
           split_part(t, '(', 1) AS name,
           try_cast(regexp_extract(t, '^\w+\(([0-9]+)(,[0-9]+)?\)$', 1) AS DOUBLE) AS size,
           try_cast(regexp_extract(t, ',([0-9]+)\)$', 1) AS DOUBLE) AS decimals
    FROM <normalize_target_types.sql>
)
SELECT mapping_id,
       CASE WHEN name IN ('DECIMAL', 'NUMERIC') AND size BETWEEN greatest(decimals, 1) AND 38
                OR decimals IS NULL AND (
                    name IN ('NCHAR', 'NVARCHAR') AND size BETWEEN 1 AND 4000
                    OR regexp_full_match(name, '(VAR)?(CHAR|BINARY)') AND size BETWEEN 1 AND 8000
                    OR name IN ('TIME', 'DATETIME2', 'DATETIMEOFFSET') AND size <= 7
                    OR name = 'FLOAT' AND size BETWEEN 1 AND 53) THEN t
            WHEN name IN ('NVARCHAR', 'VARCHAR', 'VARBINARY') THEN name || '(MAX)'
            WHEN name = 'FLOAT' THEN name
            WHEN regexp_full_match(t, 'N?CHAR|BINARY|DECIMAL|NUMERIC|TIME|DATETIME(2|OFFSET)?|BIT'
                || '|N?TEXT|IMAGE|XML|GEOGRAPHY|GEOMETRY|(TINY|SMALL|BIG)?INT|INTEGER|REAL'
                || '|(SMALL)?MONEY|SMALLDATETIME|UNIQUEIDENTIFIER|SQL_VARIANT|HIERARCHYID') THEN t
       END AS new_type
FROM parts
