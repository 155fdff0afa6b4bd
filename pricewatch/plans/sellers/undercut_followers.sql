-- Cuts that come up to three days after the cheapest cut of a product and day.
WITH days AS (
    SELECT seller, product_code, snapshot_date, bool_or(violates) AS violates,
           min(price) FILTER (violates) AS price
    FROM {{judged_sightings}}
    WHERE seller IS NOT NULL AND product_code IS NOT NULL
    GROUP BY seller, product_code, snapshot_date
), cuts AS (
    SELECT * FROM days
    QUALIFY violates
        AND NOT lag(violates) OVER (PARTITION BY seller, product_code ORDER BY snapshot_date)
), leaders AS (
    SELECT * FROM cuts
    QUALIFY row_number() OVER (PARTITION BY product_code, snapshot_date ORDER BY price, seller) = 1
)
SELECT l.seller AS leader, c.seller AS follower, count(*) AS follow_count,
       count(DISTINCT product_code) AS product_count, max(c.snapshot_date) AS last_follow_day
FROM cuts c JOIN leaders l USING (product_code)
WHERE c.snapshot_date - l.snapshot_date BETWEEN 1 AND 3 AND c.seller <> l.seller
GROUP BY ALL
