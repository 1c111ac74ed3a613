WITH accesses AS (
    SELECT DISTINCT log_id, logged_at, caller, caller_ip, operation_name,
           subject_name AS secret_name, status
    FROM service_log
    WHERE category = 'SecretAudit'
)
SELECT 'read' AS report, * FROM accesses
WHERE operation_name = 'SecretGet'
  AND logged_at > (SELECT max(logged_at) FROM service_log) - INTERVAL 1 DAY
UNION ALL
SELECT 'denied', * FROM accesses
WHERE status IS DISTINCT FROM 'Success'
  AND logged_at > (SELECT max(logged_at) FROM service_log) - INTERVAL 7 DAY
