SELECT subject_name AS job_name, count(*) AS total_runs,
       count(*) FILTER (status = 'Succeeded') AS succeeded_runs,
       count(*) FILTER (status = 'Failed') AS failed_runs,
       avg(duration_ms) / 1000 AS avg_duration_sec
FROM (SELECT DISTINCT * FROM service_log)
WHERE category = 'JobRuns' AND logged_at > (SELECT max(logged_at) FROM service_log) - INTERVAL 7 DAY
GROUP BY subject_name
