SELECT employee_id, row_number() OVER (ORDER BY salary DESC, employee_id)::INTEGER AS place,
       coalesce(first_name, 'UNKNOWN') || ' ' || last_name AS full_name, department_id,
       format('{:,.2f}', salary::DOUBLE) AS salary_label,
       rank() OVER (PARTITION BY department_id ORDER BY salary DESC) AS dept_salary_rank
FROM src_employees
WHERE salary IS NOT NULL
QUALIFY place <= 10
