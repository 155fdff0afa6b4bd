-- Sellers with violations that lack a usable group.
WITH sightings AS {{judged_sightings}}
SELECT seller, count(*) AS hidden_rows, count(DISTINCT listing_id) AS hidden_listings,
       min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
       (SELECT seller_group FROM sightings
        WHERE seller = hidden.seller AND client IS NOT NULL
        ORDER BY snapshot_date DESC, seller_group DESC LIMIT 1) AS last_usable_group
FROM sightings hidden
WHERE violates AND client IS NULL
GROUP BY seller
