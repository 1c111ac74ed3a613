WITH newest AS (
    FROM column_mappings
    QUALIFY mapping_id = max(mapping_id)
        OVER (PARTITION BY schema_name, source_table, source_column)
)
SELECT CASE grouping(schema_name, source_table) WHEN 0 THEN 'table' WHEN 1 THEN 'schema' ELSE 'all'
       END AS rollup_level,
       schema_name, source_table,
       count(*) FILTER (upper(trim(risk, ' ')) = 'LOW') AS low_count,
       count(*) FILTER (upper(trim(risk, ' ')) = 'MEDIUM') AS medium_count,
       count(*) FILTER (upper(trim(risk, ' ')) = 'HIGH') AS high_count,
       count(*) - low_count - medium_count - high_count AS unrated_count,
       CASE WHEN high_count > 0 THEN 'High' WHEN medium_count > 0 THEN 'Medium' ELSE 'Low'
       END AS worst_risk,
       CASE worst_risk WHEN 'High' THEN 'CAUTION' WHEN 'Medium' THEN 'PROCEED WITH REVIEW' ELSE 'GO'
       END AS recommendation
FROM newest
GROUP BY ROLLUP (schema_name, source_table)
