WITH mapped AS (
    SELECT 'customers' AS table_name, customer_id AS row_key,
           concat_ws(',', if(length(customer_name) > 50, 'customer_name', NULL),
                     if(email IS NULL, 'email', NULL)) AS bad_columns,
           customer_name AS full_name, email
    FROM src_customers
    UNION ALL BY NAME
    SELECT 'orders' AS table_name, order_id AS row_key, round(total_amount, 2) AS amount,
           concat_ws(',', if(quantity BETWEEN -32768 AND 32767, NULL, 'quantity'),
                     if(abs(amount) >= 100000000, 'total_amount', NULL)) AS bad_columns,
           quantity, amount <> total_amount AS altered
    FROM src_orders
    UNION ALL BY NAME
    SELECT 'employees' AS table_name, employee_id AS row_key, '' AS bad_columns, review_score,
           if(regexp_full_match(annual_bonus, '-?[0-9]+(\.[0-9]+)?'),
              try_cast(annual_bonus AS DOUBLE), NULL) AS bonus,
           abs(notice_seconds::HUGEINT) AS span,
           if(notice_seconds < 0, '-', '+') || (span // 86400) || ' '
               || (TIME '00:00:00' + to_seconds((span % 86400)::INT)) AS notice_text
    FROM src_employees
)
SELECT table_name, row_key, bad_columns,
       if(bad_columns = '', full_name, NULL) AS full_name,
       if(bad_columns = '', email, NULL) AS email,
       if(bad_columns = '', quantity, NULL) AS quantity,
       if(bad_columns = '', amount, NULL) AS total_amount,
       if(isfinite(review_score), review_score, NULL) AS review_score,
       if(isfinite(bonus), bonus, NULL) AS annual_bonus, notice_text,
       if(bool_or(bad_columns <> '' OR altered) OVER (PARTITION BY table_name), 'FAIL', 'PASS')
           AS validation
FROM mapped
