-- Each calendar day's listings against the median of the week before.
WITH sightings AS {{judged_sightings}}, calendar AS (
    SELECT unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
        AS snapshot_date
    FROM sightings
), counts AS (
    SELECT snapshot_date, count(DISTINCT listing_id) AS listing_count
    FROM calendar LEFT JOIN sightings USING (snapshot_date)
    GROUP BY ALL
), compared AS (
    SELECT *, (SELECT median(listing_count) FROM counts earlier
               WHERE c.snapshot_date - earlier.snapshot_date BETWEEN 1 AND 7) AS usual_count
    FROM counts c
)
SELECT *, CASE WHEN listing_count = 0 THEN 'missing'
               WHEN listing_count < usual_count / 2 THEN 'thin' ELSE 'ok' END AS status
FROM compared
