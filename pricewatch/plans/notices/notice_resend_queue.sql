-- Ready notices without a successful attempt on the run date.
SELECT o.address, o.client, attachment_name,
       count(DISTINCT notice_id) AS attempt_count, max(sent_at) AS last_attempt_at
FROM {{notice_outbox}} o
LEFT JOIN notice_log l ON l.address = o.address AND sent_at::DATE = DATE '2025-03-14'
WHERE status = 'ready'
GROUP BY ALL
HAVING count(*) FILTER (outcome = 'sent') = 0
