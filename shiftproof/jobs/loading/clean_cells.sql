WITH measured AS (
    SELECT *, abs(CAST(notice_seconds AS HUGEINT)) AS notice,
           CASE WHEN regexp_full_match(annual_bonus, '-?[0-9]+(\.[0-9]+)?')
                THEN length(ltrim(regexp_replace(annual_bonus, '[-.]', '', 'g'), '0')) END AS digits
    FROM src_employees
)
SELECT employee_id,
       CASE WHEN isfinite(review_score) THEN review_score END AS review_score,
       CASE WHEN digits <= 38 THEN annual_bonus END AS bonus_exact,
       CASE WHEN digits > 38 AND isfinite(TRY_CAST(annual_bonus AS DOUBLE))
            THEN TRY_CAST(annual_bonus AS DOUBLE) END AS bonus_float,
       printf('%s%d %02d:%02d:%02d', if(notice_seconds < 0, '-', '+'),
              notice // 86400, notice // 3600 % 24, notice // 60 % 60, notice % 60) AS notice_text,
       lower(hex(badge)) AS badge_hex
FROM measured
