WITH steps AS (
    SELECT *,
           '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}' AS address,
           '[0-9]{4}([ -]?[0-9]{4}){3}' AS card,
           '[0-9]{3}-[0-9]{2}-[0-9]{4}' AS national_number,
           '[0-9]{3}[-. ][0-9]{3}[-. ][0-9]{4}' AS phone,
           regexp_replace(resume_text, address, '[REDACTED]', 'g') AS no_addresses,
           regexp_replace(no_addresses, card, '[REDACTED]', 'g') AS no_cards,
           regexp_replace(no_cards, national_number, '[REDACTED]', 'g') AS no_numbers,
           len(regexp_extract_all(resume_text, address))
               + len(regexp_extract_all(no_addresses, card))
               + len(regexp_extract_all(no_cards, national_number))
               + len(regexp_extract_all(no_numbers, phone)) AS matches
    FROM src_employees
)
SELECT employee_id, if(email IS NULL, NULL, '[REDACTED]') AS email,
       if(phone_number IS NULL, NULL, '[REDACTED]') AS phone_number, job_code,
       regexp_replace(no_numbers, phone, '[REDACTED]', 'g') AS resume_text,
       coalesce(matches, 0)::INTEGER AS redactions
FROM steps
