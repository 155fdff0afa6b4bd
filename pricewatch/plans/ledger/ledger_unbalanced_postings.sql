-- Postings that do not balance or are not numbered from 1 without holes.
SELECT file_name, regexp_replace(batch_ref, '/\d+$', '') AS posting_ref,
       min(line_no) AS first_line_no,
       count(*) AS entry_count,
       sum(debit)::DECIMAL(28, 2) AS debit_total,
       sum(credit)::DECIMAL(28, 2) AS credit_total,
       sum(debit) <> sum(credit) AS unbalanced,
       list_sort(list(try_cast(split_part(batch_ref, '/', 3) AS BIGINT)))
           IS DISTINCT FROM generate_series(1, count(*)) AS broken_sequence
FROM {{ledger_extract}}
GROUP BY file_name, posting_ref
HAVING unbalanced OR broken_sequence
