WITH texts AS (
    SELECT customer_id, customer_name,
           trim(credit_limit, ' ') AS credit_text, trim(birth_date, ' ') AS birth_text,
           trim(is_active, ' ') AS active_text, trim(loyalty_points, ' ') AS points_text
    FROM src_customers
)
SELECT customer_id, customer_name AS full_name,
       CASE WHEN regexp_full_match(credit_text, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(regexp_replace(credit_text, '(\....).*', '\1') AS DECIMAL(10, 2))
       END AS credit_limit,
       CASE WHEN regexp_full_match(birth_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             AND birth_text >= '0001'
            THEN TRY_CAST(birth_text AS DATE) END AS born_on,
       CASE active_text WHEN '1' THEN true WHEN '0' THEN false END AS is_active,
       CASE WHEN regexp_full_match(points_text, '[+-]?[0-9]+')
            THEN TRY_CAST(points_text AS INTEGER) END AS points,
       concat_ws(',',
           CASE WHEN credit_text <> '' AND credit_limit IS NULL THEN 'credit_limit' END,
           CASE WHEN birth_text <> '' AND born_on IS NULL THEN 'birth_date' END,
           CASE WHEN active_text <> '' AND is_active IS NULL THEN 'is_active' END,
           CASE WHEN points_text <> '' AND points IS NULL THEN 'loyalty_points' END
       ) AS failed_columns
FROM texts
