-- Every ledger record with its fields, as far as they can be found.
WITH amounts AS (
    SELECT *, regexp_extract(
        substr(record_text, 11),
        '(?s)^(.*?)(\d{1,3}(?:\.\d{3})*,\d{2}|\d+,?\d*){{space}}+'
            || '(\d{1,3}(?:\.\d{3})*,\d{2}|\d+,?\d*){{space}}+(.*)$',
        ['head', 'debit', 'credit', 'account']) AS a
    FROM {{ledger_record_assembly}}
), batches AS (
    SELECT *, regexp_extract(a.head, '(?s)^(.*?)(\d+/\d+/\d+)(.*)$', ['text', 'ref', 'tail']) AS b
    FROM amounts
), worded AS (
    SELECT *, regexp_extract_all(b.tail, '{{non_space}}+') AS words FROM batches
)
SELECT file_name, line_no, record_text,
       left(record_text, 10) AS entry_date_text,
       try_strptime(left(record_text, 10), '%d/%m/%Y')::DATE AS entry_date,
       regexp_replace(b.text, '{{outer_space}}', '', 'g') AS description,
       b.ref AS batch_ref,
       words[1] AS origin, words[2] AS establishment, words[3] AS business_unit,
       coalesce(try_cast(replace(replace(a.debit, '.', ''), ',', '.') AS DECIMAL(18, 2)), 0)
           AS debit,
       coalesce(try_cast(replace(replace(a.credit, '.', ''), ',', '.') AS DECIMAL(18, 2)), 0)
           AS credit,
       regexp_replace(a.account, '{{outer_space}}', '', 'g') AS counter_account,
       regexp_matches(a.head, '{{non_space}}$') AS suspect,
       CASE WHEN NOT regexp_matches(substr(record_text, 11), '^{{space}}') THEN 'no_date'
            WHEN a.debit = '' THEN 'no_amounts'
            WHEN b.ref = '' THEN 'no_batch'
            WHEN len(words) < 3 THEN 'few_tokens' END AS reject_reason
FROM worded
