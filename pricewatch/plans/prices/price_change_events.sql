-- Quotes that differ from the listing's previous one.
WITH quotes AS (
    SELECT listing_id, snapshot_date, price, suggested_price, price < suggested_price AS below
    FROM {{judged_sightings}}
    WHERE listing_id IS NOT NULL AND price IS NOT NULL AND suggested_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, snapshot_date ORDER BY price, suggested_price DESC) = 1
)
SELECT q.listing_id, q.snapshot_date, p.snapshot_date AS previous_day,
       p.price AS old_price, q.price, p.suggested_price AS old_suggested_price, q.suggested_price,
       CASE WHEN q.suggested_price = p.suggested_price THEN 'seller'
            WHEN q.price = p.price THEN 'list' ELSE 'both' END AS cause,
       CASE WHEN q.below AND NOT p.below THEN 'fell_below'
            WHEN p.below AND NOT q.below THEN 'recovered' ELSE 'none' END AS crossing
FROM quotes q
ASOF JOIN quotes p ON q.listing_id = p.listing_id AND q.snapshot_date > p.snapshot_date
WHERE q.price <> p.price OR q.suggested_price <> p.suggested_price
