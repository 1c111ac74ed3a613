WITH transitions AS (
    SELECT *, upper(trim(new_status, ' ')) AS state
    FROM audit_log
    WHERE action_name = 'STATUS_TRANSITION' AND plan_id IS NOT NULL AND new_status IS NOT NULL
),
plans AS (
    SELECT plan_id, state AS plan_state, logged_at AS state_since
    FROM transitions
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY logged_at DESC, audit_id DESC) = 1
)
SELECT p.*, log_id AS job_log_id, status AS job_status,
       CASE WHEN log_id IS NULL THEN 'start'
            WHEN status = 'Succeeded' THEN if(plan_state = 'RUNNING', 'validate', 'execute')
            WHEN status IN ('Failed', 'Cancelled') THEN 'retry'
            ELSE 'wait' END AS next_step
FROM plans p
LEFT JOIN service_log j
  ON j.plan_id = p.plan_id AND category = 'JobRuns' AND logged_at >= state_since
WHERE plan_state IN ('RUNNING', 'DRY_RUN')
QUALIFY row_number() OVER (PARTITION BY p.plan_id ORDER BY logged_at DESC, log_id DESC) = 1
