WITH source_columns AS (
    SELECT *, trim(regexp_replace(upper(data_type), '\([^)]*\)', '', 'g'), ' ') AS base
    FROM catalog_columns
    WHERE db_side = 'source'
)
SELECT entry_id,
       CASE WHEN base IN ('LONG', 'LONG RAW', 'IMAGE', 'SQL_VARIANT', 'GEOGRAPHY', 'GEOMETRY',
                          'BFILE', 'ANYDATA')
              OR base LIKE 'INTERVAL%'
              OR base = 'NUMBER' AND coalesce(data_precision, 0) = 0 THEN 'High'
            WHEN base IN ('CLOB', 'NCLOB', 'BLOB', 'XMLTYPE', 'TEXT', 'NTEXT', 'HIERARCHYID',
                          'MONEY', 'DATE', 'FLOAT', 'RAW')
              OR base LIKE '%TIME ZONE'
              OR base = 'NUMBER' AND data_precision > 18
              OR base IN ('VARCHAR2', 'NVARCHAR2', 'VARCHAR') AND data_length > 4000 THEN 'Medium'
            ELSE 'Low' END AS risk,
       CASE risk WHEN 'Low' THEN 'Direct'
                 WHEN 'Medium' THEN 'Type Conversion'
                 ELSE 'Review Required' END AS transformation,
       if(risk = 'Low', 0.95, 0.70) AS confidence,
       if(risk = 'Low', 'Compatible', 'Review Required') AS review_status,
       risk = 'Low' AS approved
FROM source_columns
