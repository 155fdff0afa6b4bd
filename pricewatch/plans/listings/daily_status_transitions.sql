-- Each feed day's listings against those of the feed day before.
WITH days AS (
    SELECT listing_id, snapshot_date, if(violates, 'violating', 'compliant') AS status,
           dense_rank() OVER (ORDER BY snapshot_date) AS feed_no
    FROM {{listing_days}}
), feed_days AS (
    SELECT DISTINCT feed_no, snapshot_date FROM days
), moves AS (
    SELECT coalesce(b.feed_no, a.feed_no + 1) AS feed_no,
           coalesce(a.status, 'absent') AS from_status, coalesce(b.status, 'absent') AS to_status
    FROM days a FULL JOIN days b ON a.listing_id = b.listing_id AND a.feed_no + 1 = b.feed_no
)
SELECT today.snapshot_date, earlier.snapshot_date AS previous_day, from_status, to_status,
       count(*) AS listing_count
FROM moves
JOIN feed_days today USING (feed_no)
JOIN feed_days earlier ON earlier.feed_no = moves.feed_no - 1
GROUP BY ALL
