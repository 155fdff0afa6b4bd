-- Debits and credits at each grain.
SELECT CASE WHEN grouping(establishment) = 1 THEN 'month'
            WHEN grouping(business_unit) = 1 THEN 'establishment'
            WHEN grouping(account) = 1 THEN 'unit' ELSE 'account' END AS grain,
       month_start, establishment, business_unit, account,
       count(*) AS entry_count,
       count(*) FILTER (suspect) AS suspect_count,
       sum(debit)::DECIMAL(28, 2) AS debit_total,
       sum(credit)::DECIMAL(28, 2) AS credit_total,
       sum(debit - credit)::DECIMAL(28, 2) AS net
FROM (SELECT *, date_trunc('month', entry_date)::DATE AS month_start FROM {{ledger_entries}})
GROUP BY month_start, ROLLUP (establishment, business_unit, account)
