WITH saved_plans AS (
    -- json_valid tolerates trailing commas, NaN and Infinity; they are looked for outside strings.
    SELECT json_valid(details) AND regexp_matches(details, '^\s*[\[{]')
           AND NOT regexp_matches(regexp_replace(details, '"([^"\\]|\\.)*"', '""', 'g'),
                                  '(?i),\s*[\]}]|nan|inf') AS is_json
    FROM audit_log
    WHERE action_name = 'PLAN_SAVED'
),
counts (rule_name, table_name, checked_rows, violations) AS (
    SELECT 'order_id_not_null', 'tgt_orders', count(*), count(*) - count(order_id)
    FROM tgt_orders
    UNION ALL
    SELECT 'customer_id_not_null', 'tgt_orders', count(*), count(*) - count(customer_id)
    FROM tgt_orders
    UNION ALL
    SELECT 'product_id_not_null', 'tgt_orders', count(*), count(*) - count(product_id)
    FROM tgt_orders
    UNION ALL
    SELECT 'quantity_positive', 'tgt_orders', count(*), count(*) FILTER (quantity <= 0)
    FROM tgt_orders
    UNION ALL
    SELECT 'modified_after_order', 'tgt_orders', count(*),
           count(*) FILTER (last_modified < order_date)
    FROM tgt_orders
    UNION ALL
    SELECT 'status_allowed', 'audit_log', count(*), count(*) FILTER (new_status NOT IN (
               'DRAFT', 'ANALYZING', 'AWAITING_APPROVAL', 'APPROVED', 'DRY_RUN',
               'READY_FOR_EXECUTION', 'RUNNING', 'COMPLETED', 'FAILED', 'CANCELLED',
               'VALIDATION_FAILED'))
    FROM audit_log
    UNION ALL
    SELECT 'plan_is_json', 'audit_log', count(*), count(*) FILTER (NOT is_json) FROM saved_plans
)
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status FROM counts
