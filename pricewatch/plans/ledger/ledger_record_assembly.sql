-- Each dated line joined with the lines that continue it.
WITH kept AS (
    SELECT *, max(line_no) FILTER (regexp_matches(line, '^\d\d/\d\d/\d{4}')) OVER (
        PARTITION BY file_name ORDER BY line_no) AS opened_at
    FROM ledger_lines
    WHERE regexp_matches(line, '{{non_space}}')
      AND NOT regexp_matches(
          line, '^(-{64}|ACME|Página:|Período:|Cenário Contábil:|Data {7}Histórico)')
)
SELECT file_name, opened_at AS line_no, count(*) AS line_count,
       arg_min(line, kept.line_no) || ' ' || coalesce(
           string_agg(regexp_replace(line, '{{outer_space}}', '', 'g'), ' ' ORDER BY kept.line_no)
               FILTER (kept.line_no > opened_at), '') AS record_text
FROM kept
WHERE opened_at IS NOT NULL
GROUP BY file_name, opened_at
