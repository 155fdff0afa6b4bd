-- The balance of each establishment and account after every sound entry.
SELECT file_name, line_no, establishment, account, entry_date,
       (debit - credit)::DECIMAL(18, 2) AS amount,
       (sum(debit - credit) OVER (
           PARTITION BY establishment, account ORDER BY entry_date, file_name, line_no
       ))::DECIMAL(28, 2) AS balance
FROM {{ledger_entries}}
WHERE NOT suspect AND entry_date IS NOT NULL
