-- Listing-days on which the two histories disagree.
WITH in_main AS (
    SELECT listing_id, snapshot_date, count(*) AS n, min(price) AS price
    FROM {{judged_sightings}}
    WHERE restricted
    GROUP BY ALL
), in_restricted AS (
    SELECT listing_id, snapshot_date, count(*) AS n, min(price) AS price
    FROM {{scan_restricted_snapshots}}
    GROUP BY ALL
)
SELECT listing_id, snapshot_date,
       CASE WHEN r.n IS NULL THEN 'only_main' WHEN m.n IS NULL THEN 'only_restricted'
            WHEN m.price IS DISTINCT FROM r.price THEN 'price_differs' END AS finding,
       coalesce(m.n, 0) AS main_rows, coalesce(r.n, 0) AS restricted_rows,
       m.price AS main_price, r.price AS restricted_price
FROM in_main m FULL JOIN in_restricted r USING (listing_id, snapshot_date)
WHERE listing_id IS NOT NULL AND snapshot_date IS NOT NULL AND finding IS NOT NULL
