WITH line AS (
    SELECT regr_intercept(m.duration_sec, m.rows_read) AS fixed_sec,
           regr_slope(m.duration_sec, m.rows_read) AS sec_per_row
    FROM (SELECT unnest(table_metrics) AS m FROM run_reports WHERE load_mode = 'truncate_reload')
    WHERE m.error_text IS NULL AND isfinite(m.duration_sec) AND m.duration_sec > 0
    HAVING count(DISTINCT m.rows_read) > 1
),
sizes AS (
    SELECT schema_name, upper(table_name) AS name,
           if(max(table_rows) >= 0, max(table_rows), NULL) AS n
    FROM catalog_columns
    WHERE db_side = 'source'
    GROUP BY ALL
),
timed AS (
    SELECT *, (SELECT fixed_sec FROM line) + (SELECT sec_per_row FROM line) * n AS sec FROM sizes
)
SELECT schema_name, name AS table_name, n AS table_rows,
       CASE WHEN n < 1e4 THEN 1000 WHEN n < 1e5 THEN 5000 WHEN n < 1e6 THEN 10000
            WHEN n < 1e7 THEN 50000 WHEN n >= 1e7 THEN 100000 END AS batch_size,
       CASE WHEN n < 1e4 THEN 2 WHEN n < 1e5 THEN 4 WHEN n < 1e6 THEN 8
            WHEN n < 1e7 THEN 16 WHEN n >= 1e7 THEN 32 END AS connections,
       CASE WHEN n < 1e6 THEN 'keep' WHEN n < 1e7 THEN 'defer_secondary'
            WHEN n >= 1e7 THEN 'disable_and_rebuild' END AS index_strategy,
       if(sec < 0, 0, sec) AS estimated_sec
FROM timed
