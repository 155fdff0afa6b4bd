-- Restricted sightings two or three days after a notice to their client.
SELECT DISTINCT client, sent_at::DATE AS notice_day, listing_id, snapshot_date,
       (snapshot_date - sent_at::DATE)::INT AS days_after
FROM notice_log
JOIN {{scan_restricted_snapshots}}
  ON client = regexp_replace(split_part(seller_group, '-', 1), '{{outer_space}}', '', 'g')
WHERE outcome = 'sent' AND listing_id IS NOT NULL AND contains(seller_group, '-')
  AND days_after IN (2, 3)
