WITH transitions AS (
    SELECT *, upper(trim(new_status, ' ')) AS state
    FROM audit_log
    WHERE action_name = 'STATUS_TRANSITION' AND plan_id IS NOT NULL AND new_status IS NOT NULL
)
SELECT audit_id, plan_id, logged_at,
       lag(state) OVER (PARTITION BY plan_id ORDER BY logged_at, audit_id) AS from_state,
       state AS to_state
FROM transitions
QUALIFY NOT list_contains(if(from_state IS NULL, ['DRAFT'], CASE from_state
    WHEN 'DRAFT' THEN ['ANALYZING']
    WHEN 'ANALYZING' THEN ['AWAITING_APPROVAL', 'DRAFT']
    WHEN 'AWAITING_APPROVAL' THEN ['APPROVED', 'DRAFT', 'AWAITING_APPROVAL']
    WHEN 'APPROVED' THEN ['DRY_RUN', 'CANCELLED']
    WHEN 'DRY_RUN' THEN ['READY_FOR_EXECUTION', 'APPROVED']
    WHEN 'READY_FOR_EXECUTION' THEN ['RUNNING', 'CANCELLED']
    WHEN 'RUNNING' THEN ['COMPLETED', 'FAILED', 'CANCELLED']
    WHEN 'COMPLETED' THEN ['VALIDATION_FAILED']
    WHEN 'FAILED' THEN ['DRAFT', 'APPROVED']
    WHEN 'CANCELLED' THEN ['DRAFT']
    WHEN 'VALIDATION_FAILED' THEN ['RUNNING', 'DRAFT', 'CANCELLED', 'COMPLETED']
    ELSE [] END), state)
