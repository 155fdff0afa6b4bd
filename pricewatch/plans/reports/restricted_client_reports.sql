-- The restricted listings of the run date, by client report.
WITH reported AS (
    SELECT *
    FROM {{scan_restricted_snapshots}} JOIN {{scan_restricted_state}} USING (listing_id)
    WHERE snapshot_date = DATE '2025-03-14'
)
SELECT * FROM {{client_report_rows}}
