-- Whether each listing violates on each day that it was seen.
SELECT listing_id, snapshot_date, bool_or(violates) AS violates, bool_or(restricted) AS restricted,
       min(price) FILTER (violates) AS lowest_price
FROM {{judged_sightings}}
WHERE listing_id IS NOT NULL
GROUP BY listing_id, snapshot_date
