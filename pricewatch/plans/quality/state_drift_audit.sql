-- Listings whose stored state differs from the one that the history gives.
WITH history AS (
    SELECT * FROM {{scan_snapshots}} WHERE snapshot_date <= DATE '2025-03-13'
), stored AS (
    SELECT listing_id, count(*) AS n, min(first_violation_date) AS stored_first_date,
           max(violation_days) AS stored_days
    FROM {{scan_violation_state}}
    WHERE listing_id IS NOT NULL
    GROUP BY ALL
)
SELECT listing_id,
       CASE WHEN n IS NULL THEN 'missing'
            WHEN violation_days IS NULL THEN 'stale'
            WHEN n > 1 THEN 'repeated'
            WHEN stored_first_date IS DISTINCT FROM first_violation_date THEN 'wrong_start'
            WHEN stored_days IS DISTINCT FROM violation_days THEN 'wrong_days' END AS finding,
       coalesce(n, 0) AS stored_rows, stored_first_date, stored_days,
       first_violation_date AS expected_first_date, violation_days AS expected_days
FROM stored FULL JOIN {{running_violations}} USING (listing_id)
WHERE finding IS NOT NULL
