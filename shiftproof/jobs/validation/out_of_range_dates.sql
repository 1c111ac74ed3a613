WITH dates AS (
    SELECT customer_id, birth_date, trim(birth_date, ' ') AS written,
           TRY_CAST(regexp_extract(written, '^-?[0-9]+') AS DOUBLE) AS year_no
    FROM src_customers
)
SELECT customer_id, birth_date,
       CASE WHEN NOT regexp_full_match(written, '-?[0-9]{4,}-[0-9]{2}-[0-9]{2}') THEN 'malformed'
            WHEN year_no < 1 THEN 'before_range'
            WHEN year_no > 9999 THEN 'after_range'
            WHEN TRY_CAST(right(written, 10) AS DATE) IS NULL THEN 'no_such_day' END AS problem
FROM dates
WHERE written <> '' AND problem IS NOT NULL
