SELECT employee_id, coalesce(first_name, 'UNKNOWN') || ' ' || last_name AS full_name, department_id,
       format('{:,.2f}', salary::DOUBLE) AS salary_label,
       rank() OVER (department ORDER BY salary DESC NULLS LAST) AS dept_salary_rank,
       count(*) OVER department AS employee_count,
       (sum(salary) OVER department)::DECIMAL(18, 2) AS total_salary,
       avg(salary) OVER department AS avg_salary, max(salary) OVER department AS max_salary
FROM src_employees
WHERE department_id IS NOT NULL
WINDOW department AS (PARTITION BY department_id)
