-- The lowest, median and highest offer of each product and day.
WITH priced AS (
    SELECT * FROM {{judged_sightings}}
    WHERE listing_id IS NOT NULL AND product_code IS NOT NULL AND price > 0
), spread AS (
    SELECT product_code, snapshot_date, count(*) AS offer_count, min(price) AS min_price,
           median(price::DOUBLE) AS median_price, max(price) AS max_price
    FROM (SELECT product_code, snapshot_date, listing_id, min(price) AS price
          FROM priced GROUP BY ALL)
    GROUP BY ALL
)
SELECT product_code, snapshot_date, offer_count, count(DISTINCT seller) AS seller_count,
       min_price, median_price, max_price,
       min(seller) FILTER (price = min_price) AS cheapest_seller
FROM spread JOIN priced USING (product_code, snapshot_date)
GROUP BY ALL
