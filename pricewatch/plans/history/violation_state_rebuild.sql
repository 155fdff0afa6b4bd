-- Each listing's running price violation on the run date.
WITH history AS (SELECT * FROM {{scan_snapshots}} WHERE snapshot_date <= DATE '2025-03-14')
SELECT * FROM {{running_violations}}
