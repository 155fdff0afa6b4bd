-- The sections of both reports after the exports have been loaded.
WITH history AS (
    SELECT * FROM {{history_after_day_load}} WHERE snapshot_date <= DATE '2025-03-17'
), summary AS (
    WITH reported AS (
        SELECT *
        FROM history JOIN {{running_violations}} USING (listing_id)
        WHERE snapshot_date = DATE '2025-03-17'
          AND starts_with(product, '(RESTRITOS)') IS NOT TRUE
          AND starts_with(product, '(NÃO MONITORADO)') IS NOT TRUE
    )
    SELECT 'summary' AS report, NULL::VARCHAR AS report_key, * FROM {{report_rows}}
), restricted AS (
    WITH reported AS (
        SELECT *, min(snapshot_date) OVER listing AS first_violation_date,
               count(*) OVER listing AS violation_days
        FROM history
        WHERE starts_with(product, '(RESTRITOS)') AND listing_id IS NOT NULL
        WINDOW listing AS (PARTITION BY listing_id)
        QUALIFY snapshot_date = DATE '2025-03-17'
    )
    SELECT 'restricted' AS report, * FROM {{client_report_rows}}
)
SELECT report, representative, client,
       count(*) AS row_count,
       count(*) FILTER (severity = 'high') AS high_rows,
       max(violation_days) AS longest_days,
       (SELECT count(*) FROM notice_recipients
        WHERE regexp_extract(attachment_path, '[^/\\]*$') = r.report_key || '.xlsx')
           AS recipient_count
FROM (FROM summary UNION ALL FROM restricted) r
GROUP BY report, representative, client, report_key
