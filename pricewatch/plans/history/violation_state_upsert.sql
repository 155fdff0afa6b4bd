-- The stored state advanced by the snapshot of the run date.
WITH stored AS (
    SELECT listing_id, true AS is_stored, min(first_violation_date) AS since,
           max(violation_days) AS days
    FROM {{scan_violation_state}}
    GROUP BY ALL
), today AS (
    SELECT listing_id, count(*) FILTER (violates) AS n,
           bool_or((price < suggested_price) IS NOT TRUE) AS is_reset
    FROM {{judged_sightings}}
    WHERE snapshot_date = DATE '2025-03-14'
    GROUP BY ALL
)
SELECT listing_id,
       CASE WHEN is_stored AND NOT is_reset AND n > 0 THEN 'extend'
            WHEN n > 0 THEN 'start'
            WHEN is_reset THEN 'delete'
            ELSE 'keep' END AS merge_action,
       CASE merge_action WHEN 'extend' THEN coalesce(since, DATE '2025-03-14')
                         WHEN 'start' THEN DATE '2025-03-14'
                         WHEN 'keep' THEN since END AS first_violation_date,
       CASE merge_action WHEN 'extend' THEN coalesce(days, 0) + n
                         WHEN 'start' THEN n
                         WHEN 'keep' THEN days END AS violation_days
FROM stored FULL JOIN today USING (listing_id)
WHERE listing_id IS NOT NULL AND (is_stored OR n > 0)
