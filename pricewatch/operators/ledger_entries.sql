-- The extracted entries with their bare account codes.
SELECT *, regexp_extract(counter_account, '^{{non_space}}*') AS account FROM {{ledger_extract}}
