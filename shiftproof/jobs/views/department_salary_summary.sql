SELECT department_id, count(*) AS employee_count, sum(salary)::DECIMAL(18, 2) AS total_salary,
       avg(salary) AS avg_salary, max(salary) AS max_salary,
       'Dept ' || department_id || ' has ' || employee_count || ' employee(s), total salary '
           || coalesce(total_salary, 0) AS summary_line
FROM src_employees
GROUP BY department_id
