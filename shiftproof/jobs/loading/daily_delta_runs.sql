WITH changes AS (
    SELECT DISTINCT change_id, last_modified, CAST(landed_at AS DATE) AS landed_on FROM order_deltas
),
runs AS (
    SELECT run_date,
           (SELECT greatest(max(last_modified), TIMESTAMP '1900-01-01')
            FROM changes WHERE landed_on < run_date) AS previous_mark
    FROM (SELECT DISTINCT landed_on AS run_date FROM changes)
),
seen AS (
    SELECT *, coalesce(last_modified > previous_mark, false) AS in_delta
    FROM runs JOIN changes ON landed_on <= run_date
)
SELECT run_date, previous_mark,
       coalesce(max(last_modified) FILTER (in_delta), previous_mark) AS new_mark,
       count(*) FILTER (in_delta) AS delta_rows,
       count(*) FILTER (NOT in_delta AND landed_on = run_date) AS missed_rows,
       if(delta_rows > 0, 'Succeeded', 'Skipped_NoDeltaRows') AS status
FROM seen
GROUP BY run_date, previous_mark
