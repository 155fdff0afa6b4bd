-- Client report rows from a relation named reported, each with the key of its report.
WITH named AS (
    SELECT *, regexp_replace(client, '{{outer_space}}', '', 'g') AS name FROM {{report_rows}}
), slugged AS (
    SELECT *, regexp_replace(name, '[/ ]', '_', 'g') AS slug FROM named
)
SELECT CASE WHEN slug = '' OR count(DISTINCT name) OVER (PARTITION BY slug) > 1
            THEN slug || '_' || left(md5(name), 8) ELSE slug END AS report_key,
       * EXCLUDE (name, slug)
         REPLACE (coalesce(nullif(representative, ''), 'Desconhecido') AS representative)
FROM slugged
