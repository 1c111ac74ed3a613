SELECT DISTINCT log_id, logged_at, category, resource_name, subject_name, operation_name,
       error_code, error_text
FROM service_log
WHERE status = 'Failed' AND logged_at > (SELECT max(logged_at) FROM service_log) - INTERVAL 1 DAY
