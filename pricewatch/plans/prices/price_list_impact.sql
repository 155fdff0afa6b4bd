-- Offers of the run date whose status differs under the next price list.
WITH offers AS (
    SELECT listing_id, product_code, min(price) AS price,
           unnest([DATE '2025-03-14', DATE '2025-04-01']) AS judged_on
    FROM {{judged_sightings}}
    WHERE snapshot_date = DATE '2025-03-14'
      AND listing_id IS NOT NULL AND product_code IS NOT NULL AND price IS NOT NULL
    GROUP BY listing_id, product_code
), judged AS (
    SELECT o.*, list_price,
           CASE WHEN valid_from IS NULL THEN 'unlisted' WHEN is_restricted THEN 'restricted'
                WHEN price < list_price THEN 'below' ELSE 'ok' END AS status
    FROM offers o
    ASOF LEFT JOIN {{price_versions}} v
      ON o.product_code = v.product_code AND judged_on >= valid_from
)
SELECT listing_id, product_code, price,
       first(list_price ORDER BY judged_on) AS old_list_price,
       last(list_price ORDER BY judged_on) AS new_list_price,
       first(status ORDER BY judged_on) AS old_status,
       last(status ORDER BY judged_on) AS new_status
FROM judged
GROUP BY ALL
HAVING old_status <> new_status
