-- Listings most of whose offers are far from the product's median of the day.
WITH offers AS (
    SELECT product_code, snapshot_date, listing_id, min(price)::DECIMAL(28, 2) AS price
    FROM {{judged_sightings}}
    WHERE listing_id IS NOT NULL AND product_code IS NOT NULL AND price IS NOT NULL
    GROUP BY ALL
), markets AS (
    SELECT product_code, snapshot_date, list_sort(list(price))[(count(*) + 1) // 2] AS typical
    FROM offers
    GROUP BY ALL
    HAVING count(*) >= 3
), judged AS (
    SELECT *, 3 * price < typical OR price > 3 * typical AS odd
    FROM offers JOIN markets USING (product_code, snapshot_date)
)
SELECT listing_id, count(*) AS judged_offers, count(*) FILTER (odd) AS odd_offers,
       max(snapshot_date) FILTER (odd) AS last_odd_day,
       (listing_id IN (SELECT listing_id FROM excluded_listings)) IS TRUE AS already_excluded
FROM judged
GROUP BY listing_id
HAVING 2 * odd_offers > judged_offers
