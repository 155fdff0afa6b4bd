-- The history with each seller's newest group in place of its older ones.
WITH newest AS (
    SELECT seller, seller_group AS newest_group
    FROM {{scan_snapshots}}
    QUALIFY row_number() OVER (
        PARTITION BY seller
        ORDER BY snapshot_date DESC NULLS LAST, seller_group DESC NULLS LAST) = 1
)
SELECT h.* REPLACE (if(seller_group <> newest_group, newest_group, seller_group) AS seller_group),
       (h.seller_group <> newest_group) IS TRUE AS restated
FROM listing_snapshots h LEFT JOIN newest USING (seller)
