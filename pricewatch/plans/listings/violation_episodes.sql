-- Runs of violating days among the days on which a listing was seen.
WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY snapshot_date)
            - row_number() OVER (PARTITION BY listing_id, violates ORDER BY snapshot_date) AS run
    FROM {{listing_days}}
), runs AS (
    SELECT listing_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
           count(*) AS observed_days, min(lowest_price) AS lowest_price
    FROM days
    WHERE violates
    GROUP BY listing_id, run
)
SELECT r.listing_id, (row_number() OVER in_time)::INT AS episode_no,
       first_day, last_day, observed_days, r.lowest_price, d.snapshot_date AS cured_on,
       (first_day - lag(d.snapshot_date) OVER in_time)::INT AS relapse_days
FROM runs r ASOF LEFT JOIN days d ON r.listing_id = d.listing_id AND last_day < d.snapshot_date
WINDOW in_time AS (PARTITION BY r.listing_id ORDER BY first_day)
