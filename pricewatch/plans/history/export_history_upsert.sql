-- The history with the latest exported row in place of each listing and day.
WITH stored AS {{scan_snapshots}}, winners AS {{latest_exported_sightings}}
SELECT *, 'kept' AS merge_action FROM stored ANTI JOIN winners USING (listing_id, snapshot_date)
UNION ALL
SELECT *, 'updated' FROM winners SEMI JOIN stored USING (listing_id, snapshot_date)
UNION ALL
SELECT *, 'inserted' FROM winners ANTI JOIN stored USING (listing_id, snapshot_date)
