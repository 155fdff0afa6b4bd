-- Notices whose listings still offend two days later.
WITH offending AS (
    SELECT * FROM {{judged_sightings}} WHERE listing_id IS NOT NULL AND (violates OR restricted)
), notices AS (
    SELECT DISTINCT client, sent_at::DATE AS notice_day FROM notice_log WHERE outcome = 'sent'
)
SELECT n.client, notice_day, notice_day + 2 AS deadline_day,
       count(DISTINCT cited.listing_id) AS cited_listings,
       count(DISTINCT later.listing_id) AS open_listings
FROM notices n
JOIN offending cited
  ON cited.snapshot_date = notice_day
 AND regexp_replace(cited.client, '{{outer_space}}', '', 'g') = n.client
LEFT JOIN offending later
  ON later.listing_id = cited.listing_id AND later.snapshot_date = notice_day + 2
GROUP BY ALL
HAVING open_listings > 0
