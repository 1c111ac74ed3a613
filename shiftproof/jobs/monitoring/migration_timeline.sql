WITH happenings (origin, event_id, logged_at, plan_id, event_name, status, actor, duration_ms) AS (
    SELECT 'audit', audit_id, logged_at, plan_id, action_name, new_status, actor, NULL
    FROM audit_log
    UNION
    SELECT if(category = 'JobRuns', 'job', 'workflow'), log_id, logged_at, plan_id, subject_name,
           status, NULL, duration_ms
    FROM service_log
    WHERE category IN ('JobRuns', 'WorkflowRuntime')
)
SELECT origin, event_id, row_number() OVER (ORDER BY logged_at, origin, event_id) AS seq_no,
       * EXCLUDE (origin, event_id)
FROM happenings
WHERE logged_at > (SELECT max(logged_at) FROM service_log) - INTERVAL 1 DAY
