SELECT DISTINCT log_id, logged_at, subject_name AS job_name, status, rows_read, rows_copied,
       rows_read - rows_copied AS rows_skipped, duration_ms / 1000 AS duration_sec,
       CASE WHEN duration_ms > 0 THEN rows_copied / duration_sec END AS rows_per_sec
FROM service_log
WHERE category = 'ActivityRuns' AND operation_name = 'Copy'
  AND logged_at > (SELECT max(logged_at) FROM service_log) - INTERVAL 1 DAY
