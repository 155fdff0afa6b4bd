-- What became of each month's violations after two days, with and without a notice.
WITH notices AS (
    SELECT DISTINCT client, sent_at::DATE AS notice_day FROM notice_log WHERE outcome = 'sent'
), cases AS (
    SELECT listing_id, snapshot_date, month_start, count(notice_day) > 0 AS notified
    FROM {{judged_sightings}} s
    LEFT JOIN notices n
      ON notice_day = snapshot_date
     AND n.client = regexp_replace(s.client, '{{outer_space}}', '', 'g')
    WHERE violates AND listing_id IS NOT NULL
    GROUP BY ALL
)
SELECT month_start, notified, count(*) AS cases,
       count(*) FILTER (NOT violates) AS cured,
       count(*) FILTER (violates) AS still_violating,
       count(*) FILTER (violates IS NULL) AS unseen,
       cured / nullif(count(violates), 0) AS cure_rate
FROM cases c
LEFT JOIN {{listing_days}} later
  ON later.listing_id = c.listing_id AND later.snapshot_date = c.snapshot_date + 2
GROUP BY month_start, notified
