-- The sightings of each restricted listing up to the run date.
SELECT listing_id, min(snapshot_date) AS first_violation_date,
       max(snapshot_date) AS last_seen_date, count(*) AS violation_days
FROM {{scan_restricted_snapshots}}
WHERE listing_id IS NOT NULL AND snapshot_date <= DATE '2025-03-14'
GROUP BY ALL
