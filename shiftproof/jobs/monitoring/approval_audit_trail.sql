WITH steps AS (
    SELECT audit_id, plan_id, logged_at, actor, upper(trim(new_status, ' ')) AS state,
           state = 'AWAITING_APPROVAL' AS waits
    FROM audit_log
    WHERE action_name = 'STATUS_TRANSITION' AND plan_id IS NOT NULL AND new_status IS NOT NULL
),
requests AS (
    SELECT audit_id, plan_id, logged_at AS requested_at,
           first_value(if(waits, NULL, steps) IGNORE NULLS)
               OVER (history ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS decision
    FROM steps
    WINDOW history AS (PARTITION BY plan_id ORDER BY logged_at, audit_id)
    QUALIFY waits AND lag(waits) OVER history IS NOT TRUE
),
timed AS (
    SELECT *, coalesce(decision.logged_at, (SELECT max(logged_at) FROM audit_log)) AS ended_at
    FROM requests
)
SELECT audit_id, plan_id, requested_at, decision.logged_at AS decided_at,
       decision.actor AS decided_by,
       (epoch_us(ended_at) - epoch_us(requested_at)) // 1000000 AS wait_seconds,
       CASE WHEN wait_seconds > 604800 THEN 'expired' WHEN decision IS NULL THEN 'pending'
            WHEN decision.state = 'APPROVED' THEN 'approved'
            WHEN decision.state = 'DRAFT' THEN 'rejected' ELSE 'irregular' END AS outcome
FROM timed
