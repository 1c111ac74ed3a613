WITH failures AS (
    SELECT DISTINCT log_id, resource_name, logged_at,
           date_trunc('minute', logged_at) - to_minutes(unnest(range(5))) AS window_start
    FROM service_log
    WHERE category = 'JobRuns' AND status = 'Failed'
)
SELECT resource_name, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS failed_runs, max(logged_at) AS last_failure_at
FROM failures
GROUP BY resource_name, window_start
