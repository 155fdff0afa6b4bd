-- Notices on bad days belong to one case if the same clean day follows them.
WITH days AS (
    SELECT regexp_replace(client, '{{outer_space}}', '', 'g') AS client, snapshot_date AS day,
           bool_or(violates OR restricted) AS bad
    FROM {{judged_sightings}}
    WHERE listing_id IS NOT NULL AND snapshot_date <= DATE '2025-03-14'
    GROUP BY ALL
), notices AS (
    SELECT client, day,
           (SELECT min(day) FROM days later
            WHERE later.client = days.client AND later.day > days.day AND NOT bad) AS cleared_on
    FROM days
    WHERE bad AND EXISTS (
        FROM notice_log n WHERE outcome = 'sent' AND n.client = days.client AND sent_at::DATE = day)
), cases AS (
    SELECT client, warned_on, count(*) AS notice_count,
           min(day) FILTER (day >= warned_on + 2) AS suspended_on, cleared_on
    FROM (SELECT *, min(day) OVER (PARTITION BY client, cleared_on) AS warned_on FROM notices)
    GROUP BY ALL
)
SELECT client, row_number() OVER (PARTITION BY client ORDER BY warned_on)::INT AS case_no,
       warned_on, notice_count, suspended_on, cleared_on,
       coalesce(coalesce(cleared_on, DATE '2025-03-14') - suspended_on, 0) AS suspended_days
FROM cases
