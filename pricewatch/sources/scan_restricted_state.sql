-- The stored restricted listings with typed dates.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(first_violation_date, '{{day_first}}')
         THEN try_strptime(first_violation_date, '%d/%m/%Y')::DATE END AS first_violation_date)
FROM restricted_state
