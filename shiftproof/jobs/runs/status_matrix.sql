WITH checks AS (
    SELECT run_id, upper(trim(c.table_name, ' ')) AS table_name, c,
           c.status IS DISTINCT FROM 'PASS' AS failed
    FROM (SELECT run_id, unnest(check_results) AS c FROM run_reports)
    WHERE table_name NOT IN ('', '_SUMMARY')
),
kinds AS (
    SELECT *, trim(split_part(coalesce(c.check_name, ''), '(', 1), ' ') AS kind,
           if(failed, 'FAIL', 'PASS') AS status
    FROM checks
)
SELECT run_id, table_name,
       min(status) FILTER (kind = 'Row Count Match') AS row_count,
       min(status) FILTER (kind = 'Null PK') AS null_pk,
       min(status) FILTER (kind = 'Duplicate PK') AS duplicate_pk,
       min(status) FILTER (kind = 'Checksum Match') AS checksum,
       min(status) FILTER (kind = 'NULL Count') AS null_count,
       min(status) FILTER (kind = 'Column Count') AS column_count,
       min(status) FILTER (kind = 'Distinct Values') AS distinct_values,
       min(status) FILTER (kind = 'MIN') AS min_value,
       min(status) FILTER (kind = 'MAX') AS max_value,
       min(status) FILTER (kind = 'SUM') AS sum_value,
       min(status) FILTER (kind = 'Max String Length') AS max_length,
       min(status) FILTER (kind NOT IN (
           'Row Count Match', 'Null PK', 'Duplicate PK', 'Checksum Match', 'NULL Count',
           'Column Count', 'Distinct Values', 'MIN', 'MAX', 'SUM', 'Max String Length'
       )) AS other_checks
FROM kinds
GROUP BY run_id, table_name
