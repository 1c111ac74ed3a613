WITH RECURSIVE chains AS (
    SELECT employee_id, if(manager_id IS NULL, 'rooted', 'orphaned') AS ending,
           employee_id AS top_id, 0 AS load_level
    FROM src_employees e
    WHERE NOT EXISTS (FROM src_employees m WHERE m.employee_id = e.manager_id)
    UNION ALL
    SELECT e.employee_id, ending, top_id, load_level + 1
    FROM chains c JOIN src_employees e ON e.manager_id = c.employee_id
)
SELECT employee_id, coalesce(ending, 'cyclic') AS chain_state, top_id, load_level
FROM src_employees LEFT JOIN chains USING (employee_id)
