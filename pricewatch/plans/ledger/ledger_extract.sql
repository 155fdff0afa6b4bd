-- The records that pass every check.
SELECT * EXCLUDE (record_text, reject_reason)
FROM {{parsed_ledger_records}}
WHERE reject_reason IS NULL
