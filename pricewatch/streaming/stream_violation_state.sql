-- Every listing's running violation once all rows have arrived.
WITH history AS (SELECT * FROM {{judged_sightings}} WHERE listing_id IS NOT NULL)
SELECT listing_id, last_seen_date, first_violation_date,
       coalesce(running.violation_days, 0) AS violation_days,
       CASE WHEN running.violation_days >= 1
            THEN ['low', 'medium', 'high'][least(running.violation_days, 3)] END AS severity
FROM (SELECT listing_id, max(snapshot_date) AS last_seen_date FROM history GROUP BY ALL)
LEFT JOIN {{running_violations}} running USING (listing_id)
