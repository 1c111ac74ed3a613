WITH placed AS (
    SELECT DISTINCT log_id, resource_name, metric_value,
           time_bucket(INTERVAL 5 MINUTE, logged_at) - to_minutes(unnest([0, 5, 10]))
               AS window_start
    FROM service_log
    WHERE category = 'Metrics' AND subject_name = 'capacity_percent' AND isfinite(metric_value)
)
SELECT resource_name, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(*) AS readings, favg(metric_value) AS avg_percent
FROM placed
GROUP BY resource_name, window_start
HAVING round(avg_percent, 12) > 90
