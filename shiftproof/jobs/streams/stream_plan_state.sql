WITH transitions AS (
    SELECT *, upper(trim(new_status, ' ')) AS state
    FROM audit_log
    WHERE action_name = 'STATUS_TRANSITION' AND plan_id IS NOT NULL AND new_status IS NOT NULL
)
SELECT plan_id, state AS plan_state, logged_at AS updated_at, actor AS updated_by,
       min(logged_at) OVER (PARTITION BY plan_id) AS created_at,
       count(*) OVER (PARTITION BY plan_id) AS transitions
FROM transitions
QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY logged_at DESC, audit_id DESC) = 1
