WITH source_columns AS (
    SELECT *, trim(regexp_replace(upper(data_type), '\([^)]*\)', '', 'g'), ' ') AS base
    FROM catalog_columns
    WHERE db_side = 'source'
),
sized AS (
    SELECT *, data_precision AS p, coalesce(data_scale, 0) AS s,
           '(' || if(data_length >= 1, data_length::VARCHAR, 'MAX') || ')' AS n
    FROM source_columns
)
SELECT entry_id, base AS base_type,
       CASE WHEN base = 'NUMBER' AND p IS NULL THEN 'DECIMAL(38,10)'
            WHEN base = 'NUMBER' AND s = 0 AND p <= 4 THEN 'SMALLINT'
            WHEN base = 'NUMBER' AND s = 0 AND p <= 9 THEN 'INT'
            WHEN base = 'NUMBER' AND s = 0 AND p <= 18 THEN 'BIGINT'
            WHEN base = 'NUMBER' THEN 'DECIMAL(' || p || ',' || s || ')'
            WHEN base IN ('DECIMAL', 'NUMERIC') THEN concat(base, '(' || p || ',' || s || ')')
            WHEN base IN ('VARCHAR2', 'NVARCHAR2') THEN 'NVARCHAR' || n
            WHEN base = 'CHAR' THEN 'NCHAR' || n
            WHEN base = 'RAW' THEN 'VARBINARY' || n
            WHEN base IN ('VARCHAR', 'NVARCHAR', 'NCHAR', 'VARBINARY', 'BINARY') THEN base || n
            WHEN base IN ('DATE', 'DATETIME') THEN 'DATETIME2'
            WHEN base = 'TIMESTAMP' THEN 'DATETIME2(7)'
            WHEN base LIKE '%TIME ZONE' THEN 'DATETIMEOFFSET(7)'
            WHEN base LIKE 'INTERVAL%' THEN 'VARCHAR(50)'
            WHEN base IN ('CLOB', 'NCLOB', 'LONG', 'TEXT', 'NTEXT', 'SQL_VARIANT', 'GEOGRAPHY',
                          'GEOMETRY', 'HIERARCHYID') THEN 'NVARCHAR(MAX)'
            WHEN base IN ('BLOB', 'LONG RAW', 'IMAGE') THEN 'VARBINARY(MAX)'
            WHEN base = 'XMLTYPE' THEN 'XML'
            WHEN base = 'BINARY_FLOAT' THEN 'REAL'
            WHEN base = 'BINARY_DOUBLE' THEN 'FLOAT'
            WHEN base = 'INTEGER' THEN 'INT'
            WHEN base = 'MONEY' THEN 'DECIMAL(19,4)'
            WHEN base = 'SMALLMONEY' THEN 'DECIMAL(10,4)'
            WHEN base IN ('BFILE', 'ANYDATA') THEN NULL
            ELSE base END AS target_type
FROM sized
