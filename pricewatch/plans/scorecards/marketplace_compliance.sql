-- Monthly figures of each marketplace.
SELECT coalesce(nullif(regexp_extract(
           regexp_replace(regexp_replace(lower(url), '^https?://', ''), '^www\.', ''), '^[^/?#:]*'),
           ''), 'unknown') AS marketplace,
       month_start,
       count(*) FILTER (restricted) AS restricted_rows,
       count(*) FILTER (unmonitored) AS unmonitored_rows,
       count(*) FILTER (NOT restricted AND NOT unmonitored) AS monitored_rows,
       count(*) FILTER (NOT restricted AND NOT unmonitored AND violates) AS violating_rows,
       count(DISTINCT seller) AS seller_count,
       violating_rows / nullif(monitored_rows, 0) AS violation_rate
FROM {{judged_sightings}}
GROUP BY marketplace, month_start
