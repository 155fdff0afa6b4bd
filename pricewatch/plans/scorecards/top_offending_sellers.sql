-- The ten sellers with the most violating listing-days per month and representative.
WITH cases AS (
    SELECT month_start, representative, seller, listing_id, snapshot_date,
           max(suggested_price - price) AS lost
    FROM {{judged_sightings}}
    WHERE violates AND listing_id IS NOT NULL AND seller IS NOT NULL AND representative IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, representative,
       (row_number() OVER (PARTITION BY month_start, representative
                           ORDER BY count(*) DESC, sum(lost) DESC, seller))::INT AS rank_no,
       seller, count(*) AS listing_days, sum(lost)::DECIMAL(28, 2) AS shortfall
FROM cases
GROUP BY month_start, representative, seller
QUALIFY rank_no <= 10
