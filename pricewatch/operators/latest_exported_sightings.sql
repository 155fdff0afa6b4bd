-- The usable export row received last for each listing and day.
SELECT v.* EXCLUDE (row_id, lost_amounts, reject_reason)
FROM {{export_validation}} v JOIN listing_exports e USING (row_id)
WHERE reject_reason IS NULL
QUALIFY row_number() OVER (
    PARTITION BY listing_id, snapshot_date ORDER BY received_at DESC, row_id DESC) = 1
