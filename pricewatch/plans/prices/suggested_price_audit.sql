-- Sightings that disagree with the price list of their day.
WITH findings AS (
    SELECT s.product_code, snapshot_date, listing_id, valid_from, list_price,
           unnest(CASE WHEN valid_from IS NULL THEN ['no_version']
                       ELSE [if(suggested_price IS DISTINCT FROM list_price, 'wrong_price', NULL),
                             if(restricted <> is_restricted, 'wrong_mark', NULL)] END) AS finding
    FROM {{judged_sightings}} s
    ASOF LEFT JOIN {{price_versions}} v
      ON s.product_code = v.product_code AND snapshot_date >= valid_from
    WHERE s.product_code IS NOT NULL
)
SELECT product_code, snapshot_date, finding, count(*) AS row_count,
       count(DISTINCT listing_id) AS listing_count, valid_from, list_price
FROM findings
WHERE finding IS NOT NULL
GROUP BY ALL
