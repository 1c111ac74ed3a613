WITH numbers AS (
    SELECT mapping_id, trim(confidence, ' ') AS given,
           regexp_full_match(given, '[+-]?[0-9]+(\.[0-9]+)?') IS NOT TRUE AS defaulted,
           ltrim(split_part(given, '.', 1), '+0') AS whole,
           rtrim(split_part(given, '.', 2), '0') AS fraction
    FROM column_mappings
),
-- The point is moved within the text, so that a number of any length stays exact.
scaled AS (
    SELECT mapping_id, defaulted,
           CASE WHEN defaulted THEN '0.95'
                WHEN given LIKE '-%' THEN '0.00'
                WHEN length(whole) > 2 OR whole IN ('1', '10') AND fraction = '' THEN '1.00'
                ELSE '0.' || whole || fraction || '00' END AS digits
    FROM numbers
)
SELECT mapping_id, digits::DOUBLE AS score, defaulted,
       CASE WHEN digits >= '0.95' THEN 'direct'
            WHEN digits >= '0.80' THEN 'good'
            WHEN digits >= '0.60' THEN 'attention'
            ELSE 'manual' END AS band
FROM scaled
