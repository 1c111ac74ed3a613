SELECT log_id, row_number() OVER (ORDER BY duration_ms DESC, log_id)::INTEGER AS place, logged_at,
       resource_name, subject_name AS query_hash, duration_ms
FROM (SELECT DISTINCT * FROM service_log)
WHERE category = 'QueryStats' AND duration_ms IS NOT NULL
  AND logged_at > (SELECT max(logged_at) FROM service_log) - INTERVAL 1 HOUR
QUALIFY place <= 20
