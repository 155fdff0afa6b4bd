-- Exported sightings of restricted products that the restricted history lacks.
SELECT v.* EXCLUDE (row_id, lost_amounts, reject_reason)
FROM {{export_validation}} v
JOIN listing_exports USING (row_id)
ANTI JOIN {{scan_restricted_snapshots}} USING (listing_id, snapshot_date)
WHERE reject_reason IS NULL AND starts_with(product, '(RESTRITOS)')
QUALIFY row_number() OVER (
    PARTITION BY listing_id, snapshot_date ORDER BY received_at DESC, row_id DESC) = 1
