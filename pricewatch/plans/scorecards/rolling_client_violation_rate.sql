-- Distinct listings of each client in the week up to each of its days.
WITH sightings AS (
    SELECT * FROM {{judged_sightings}} WHERE listing_id IS NOT NULL
)
SELECT client, d.snapshot_date,
       count(DISTINCT listing_id) AS listings_7d,
       count(DISTINCT listing_id) FILTER (violates) AS violating_listings_7d,
       violating_listings_7d / listings_7d AS violation_rate
FROM (SELECT DISTINCT client, snapshot_date FROM sightings) d JOIN sightings s USING (client)
WHERE d.snapshot_date - s.snapshot_date BETWEEN 0 AND 6
GROUP BY client, d.snapshot_date
