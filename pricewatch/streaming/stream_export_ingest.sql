-- The distinct usable export rows.
SELECT DISTINCT * EXCLUDE (row_id, lost_amounts, reject_reason)
FROM {{export_validation}}
WHERE reject_reason IS NULL
