WITH keys AS (
    SELECT count(*) AS n, l_orderkey IS NULL OR l_linenumber IS NULL AS has_null
    FROM lineitem
    GROUP BY l_orderkey, l_linenumber
)
SELECT coalesce(sum(n), 0)::BIGINT AS total_rows,
       coalesce(sum(n) FILTER (has_null), 0)::BIGINT AS null_key_rows,
       count(*) FILTER (NOT has_null) AS distinct_keys,
       total_rows - distinct_keys AS duplicates,
       count(*) FILTER (n > 1) AS duplicate_groups,
       coalesce(sum(n) FILTER (n > 1), 0)::BIGINT AS rows_in_groups,
       if(null_key_rows = 0 AND duplicates = 0, 'PASS', 'FAIL') AS status
FROM keys
