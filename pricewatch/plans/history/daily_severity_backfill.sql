-- The running violation of each listing as of every day on which it violated.
WITH sightings AS {{judged_sightings}}, days AS (
    SELECT listing_id, snapshot_date,
           (SELECT max(snapshot_date) FROM sightings s
            WHERE s.listing_id = d.listing_id AND s.snapshot_date <= d.snapshot_date
              AND (price < suggested_price) IS NOT TRUE) AS reset_day
    FROM (SELECT DISTINCT listing_id, snapshot_date FROM sightings WHERE violates) d
)
SELECT listing_id, d.snapshot_date, min(s.snapshot_date) AS first_violation_date,
       count(*) AS violation_days, ['low', 'medium', 'high'][least(count(*), 3)] AS severity
FROM days d JOIN sightings s USING (listing_id)
WHERE violates AND s.snapshot_date BETWEEN coalesce(reset_day, s.snapshot_date) AND d.snapshot_date
GROUP BY listing_id, d.snapshot_date
