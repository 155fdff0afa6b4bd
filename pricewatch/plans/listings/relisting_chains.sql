-- Each listing's chain of predecessors, walked down from the roots.
WITH RECURSIVE listings AS (
    SELECT listing_id, seller, product_code,
           min(min(snapshot_date)) OVER (PARTITION BY listing_id) AS first_day,
           max(max(snapshot_date)) OVER (PARTITION BY listing_id) AS last_day
    FROM {{judged_sightings}}
    WHERE listing_id IS NOT NULL AND seller IS NOT NULL AND product_code IS NOT NULL
    GROUP BY listing_id, seller, product_code
    QUALIFY row_number() OVER (
        PARTITION BY listing_id ORDER BY count(*) DESC, seller, product_code) = 1
), linked AS (
    SELECT l.*, p.listing_id AS predecessor_id
    FROM listings l
    LEFT JOIN listings p
      ON p.seller = l.seller AND p.product_code = l.product_code
     AND l.first_day - p.last_day BETWEEN 1 AND 3
    QUALIFY row_number() OVER (PARTITION BY l.listing_id ORDER BY p.last_day DESC, p.listing_id) = 1
), chains AS (
    SELECT listing_id, listing_id AS root_id, 0 AS depth, first_day AS chain_first_day
    FROM linked
    WHERE predecessor_id IS NULL
    UNION ALL
    SELECT l.listing_id, root_id, depth + 1, chain_first_day
    FROM linked l JOIN chains c ON l.predecessor_id = c.listing_id
)
SELECT listing_id, seller, product_code, predecessor_id, root_id, depth, chain_first_day
FROM linked JOIN chains USING (listing_id)
