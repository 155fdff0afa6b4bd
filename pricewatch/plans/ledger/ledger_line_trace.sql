-- Each printed line with its role and its record.
WITH marked AS (
    SELECT *,
           regexp_matches(
               line, '^(-{64}|ACME|Página:|Período:|Cenário Contábil:|Data {7}Histórico)')
               OR NOT regexp_matches(line, '{{non_space}}') AS noise
    FROM ledger_lines
)
SELECT l.file_name, l.line_no,
       CASE WHEN noise THEN 'noise' WHEN r.line_no IS NULL THEN 'preamble'
            WHEN r.line_no = l.line_no THEN 'opens' ELSE 'continues' END AS role,
       CASE WHEN NOT noise THEN r.line_no END AS record_line_no
FROM marked l
ASOF LEFT JOIN {{ledger_record_assembly}} r ON l.file_name = r.file_name AND l.line_no >= r.line_no
