-- The stored reports with the names on their first banners.
SELECT file_name, regexp_replace(file_name, '\.[^.]*$', '') AS report_key,
       nullif(regexp_replace(
           regexp_extract(max(cell_text) FILTER (row_no = 5), '(?s).*Cliente:(.*)', 1),
           '{{outer_space}}', '', 'g'), '') AS client,
       nullif(regexp_replace(
           regexp_extract(max(cell_text) FILTER (row_no = 4), '(?s).*Representante:(.*)', 1),
           '{{outer_space}}', '', 'g'), '') AS representative,
       count(*) FILTER (row_no >= 7) AS data_rows
FROM report_cells
GROUP BY file_name
