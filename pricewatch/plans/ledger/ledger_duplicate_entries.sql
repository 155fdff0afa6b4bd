-- Every sound entry that repeats an earlier one.
SELECT file_name, line_no, batch_ref, debit, credit,
       first_value(file_name) OVER alike AS original_file_name,
       first_value(line_no) OVER alike AS original_line_no,
       count(*) OVER alike AS copy_count
FROM {{ledger_entries}}
WHERE NOT suspect
WINDOW alike AS (
    PARTITION BY entry_date_text, description, origin, establishment, business_unit, account,
                 debit, credit
    ORDER BY file_name, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER alike > 1
