-- The daily summary as numbered sheet rows.
WITH summary AS {{daily_violation_summary}}, sections AS (
    SELECT DISTINCT representative, client FROM summary
), body AS (
    SELECT 4 AS place, 'data' AS row_kind, product_code AS label, * FROM summary
    UNION ALL BY NAME
    SELECT *, unnest([1, 2, 3, 5]) AS place,
           unnest(['representative', 'client', 'header', 'blank']) AS row_kind,
           unnest(['Representante: ' || representative, 'Cliente: ' || client, 'codigo', NULL])
               AS label
    FROM sections
)
SELECT 3 + row_number() OVER (
           ORDER BY representative, client, place, listing_id, first_violation_date NULLS FIRST,
                    product_code NULLS FIRST, violation_days NULLS FIRST) AS row_no,
       row_kind, label, representative, client, listing_id, first_violation_date, violation_days,
       colour
FROM body
UNION ALL BY NAME
SELECT DISTINCT 1 AS row_no, 'title' AS row_kind, 'Price monitoring - 14/03/2025' AS label
FROM sections
