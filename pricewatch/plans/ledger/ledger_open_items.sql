-- Entries without a counterpart in the same place on the other side.
WITH queued AS (
    SELECT file_name, line_no, establishment, business_unit, account,
           if(debit > credit, 'debit', 'credit') AS side,
           abs(debit - credit)::DECIMAL(18, 2) AS amount,
           entry_date,
           (DATE '2025-03-14' - entry_date)::INT AS age_days,
           row_number() OVER (PARTITION BY establishment, business_unit, account, debit - credit
                              ORDER BY entry_date, file_name, line_no) AS place
    FROM {{ledger_entries}}
    WHERE NOT suspect AND entry_date <= DATE '2025-03-14' AND debit <> credit
)
SELECT * EXCLUDE (place)
FROM queued
QUALIFY count(*) OVER (PARTITION BY establishment, business_unit, account, amount, place) = 1
