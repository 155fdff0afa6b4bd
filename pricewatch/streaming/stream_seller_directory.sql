-- Each seller's newest and last known group once all rows have arrived.
SELECT seller, min(snapshot_date) AS first_seen_date, max(snapshot_date) AS last_seen_date,
       first(seller_group ORDER BY snapshot_date DESC, seller_group DESC NULLS LAST)
           AS newest_group,
       max(snapshot_date) FILTER (seller_group IS NOT NULL) AS known_date,
       first(seller_group ORDER BY snapshot_date DESC, seller_group DESC)
           FILTER (seller_group IS NOT NULL) AS known_group
FROM {{judged_sightings}}
WHERE seller IS NOT NULL
GROUP BY seller
