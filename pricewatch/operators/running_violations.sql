-- The streak that each listing of a relation named history is in at that history's end.
WITH resets AS (
    SELECT listing_id, max(snapshot_date) AS reset_day
    FROM history
    WHERE (price < suggested_price) IS NOT TRUE
    GROUP BY ALL
)
SELECT listing_id, min(snapshot_date) AS first_violation_date, count(*) AS violation_days
FROM history LEFT JOIN resets USING (listing_id)
WHERE listing_id IS NOT NULL AND price < suggested_price AND price_diff < 0
  AND snapshot_date >= coalesce(reset_day, snapshot_date)
GROUP BY ALL
