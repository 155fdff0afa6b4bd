-- Runs of days on which a listing was never away for more than three days.
WITH days AS {{listing_days}}, starts AS (
    SELECT listing_id, snapshot_date AS first_day
    FROM days d
    WHERE NOT EXISTS (SELECT 1 FROM days e
                      WHERE e.listing_id = d.listing_id
                        AND d.snapshot_date - e.snapshot_date BETWEEN 1 AND 3)
)
SELECT d.listing_id, first_day, max(snapshot_date) AS last_day, count(*) AS days_seen,
       count(*) FILTER (violates) AS violating_days,
       count(*) FILTER (restricted) AS restricted_days,
       max(snapshot_date) >= DATE '2025-03-11' AS is_open
FROM days d ASOF JOIN starts s ON d.listing_id = s.listing_id AND snapshot_date >= first_day
GROUP BY ALL
