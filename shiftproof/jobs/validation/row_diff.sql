WITH s AS (
    SELECT order_id, customer_id, product_id, order_date, quantity,
           CAST(total_amount AS DECIMAL(18, 4)) AS total_amount,
           rtrim(order_status, ' ') AS order_status, rtrim(notes, ' ') AS notes, last_modified
    FROM src_orders
),
t AS (
    SELECT order_id, customer_id, product_id, order_date, quantity,
           CAST(total_amount AS DECIMAL(18, 4)) AS total_amount,
           rtrim(order_status, ' ') AS order_status, rtrim(notes, ' ') AS notes, last_modified
    FROM tgt_orders
),
per_key AS (
    SELECT coalesce(s.order_id, t.order_id) AS order_id, count(s.order_id) > 0 AS in_source,
           count(t.present) AS target_copies,
           concat_ws(',',
               if(bool_or(s.customer_id IS DISTINCT FROM t.customer_id), 'customer_id', NULL),
               if(bool_or(s.product_id IS DISTINCT FROM t.product_id), 'product_id', NULL),
               if(bool_or(s.order_date IS DISTINCT FROM t.order_date), 'order_date', NULL),
               if(bool_or(s.quantity IS DISTINCT FROM t.quantity), 'quantity', NULL),
               if(bool_or(s.total_amount IS DISTINCT FROM t.total_amount), 'total_amount', NULL),
               if(bool_or(s.order_status IS DISTINCT FROM t.order_status), 'order_status', NULL),
               if(bool_or(s.notes IS DISTINCT FROM t.notes), 'notes', NULL),
               if(bool_or(s.last_modified IS DISTINCT FROM t.last_modified), 'last_modified', NULL)
           ) AS differing
    FROM s FULL JOIN (SELECT *, true AS present FROM t) t ON s.order_id = t.order_id
    GROUP BY 1
)
SELECT order_id,
       CASE WHEN target_copies = 0 THEN 'missing'
            WHEN NOT in_source THEN 'extra'
            WHEN differing <> '' THEN 'changed'
            WHEN target_copies > 1 THEN 'duplicated' END AS diff_type,
       target_copies, if(diff_type = 'changed', differing, '') AS changed_columns
FROM per_key
WHERE diff_type IS NOT NULL
