-- The flaws of each day.
WITH dated AS (
    SELECT *, stored AS whole_row,
           CASE WHEN regexp_full_match(snapshot_date, '{{day_first}}')
                THEN try_strptime(snapshot_date, '%d/%m/%Y')::DATE END AS day
    FROM listing_snapshots stored
), compared AS (
    SELECT *, count(DISTINCT price) OVER (PARTITION BY day, listing_id) AS prices,
           count(DISTINCT seller_group) OVER (PARTITION BY day, seller) AS owners
    FROM dated
)
SELECT day AS snapshot_date, count(*) AS row_count,
       count(*) - count(DISTINCT whole_row) AS repeated_rows,
       count(*) - count(listing_id) AS null_ids,
       count(*) - count(seller) AS null_sellers,
       count(*) - count(seller_group) AS null_groups,
       count(*) - count(price + suggested_price) AS unpriced_rows,
       count(*) FILTER ((price < suggested_price) <> (price_diff < 0)) AS sign_conflicts,
       count(DISTINCT listing_id) FILTER (prices > 1) AS conflicting_listings,
       count(DISTINCT seller) FILTER (owners > 1) AS conflicting_sellers
FROM compared
GROUP BY day
