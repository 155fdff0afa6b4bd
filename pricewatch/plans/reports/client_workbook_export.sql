-- The workbooks of a first run in which every client fits into one.
SELECT report_key, 1::BIGINT AS part,
       nullif(regexp_replace(client, '{{outer_space}}', '', 'g'), '') AS client,
       count(*) AS row_count,
       count(*) FILTER (length(regexp_replace(link, '(?i)^(https?://)?', '')) + if(
           link ILIKE 'http://%', 7, 8) > 2079) AS unlinked_rows,
       if(strlen(report_key) > 230 OR regexp_matches(report_key, '[\p{Cc}\\]'),
          md5(report_key), report_key) || '.xlsx' AS file_name,
       'files-1/' || file_name AS path
FROM (
    SELECT *, regexp_replace(
        regexp_replace(url, '{{outer_space}}', '', 'g'), '{{space}}', '%20', 'g') AS link
    FROM {{restricted_client_reports}})
GROUP BY ALL
