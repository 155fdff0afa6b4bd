-- The history with each exported day replaced by its latest export.
WITH loaded AS (
    SELECT v.* EXCLUDE (row_id, lost_amounts, reject_reason)
    FROM {{export_validation}} v JOIN listing_exports e USING (row_id)
    WHERE reject_reason IS NULL AND snapshot_date = export_date
      AND received_at = (SELECT max(received_at) FROM listing_exports
                         WHERE export_date = e.export_date)
)
SELECT *, 'export' AS loaded_from FROM loaded
UNION ALL
SELECT *, 'history' FROM {{scan_snapshots}} ANTI JOIN loaded USING (snapshot_date)
