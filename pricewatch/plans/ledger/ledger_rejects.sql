-- The records that fail a check.
SELECT file_name, line_no, reject_reason, record_text
FROM {{parsed_ledger_records}}
WHERE reject_reason IS NOT NULL
