-- Each seller's weekly figures once all rows have arrived.
SELECT seller, date_trunc('week', snapshot_date)::DATE AS week_start,
       count(*) AS row_count,
       count(*) FILTER (violates) AS violating_rows,
       sum(if(violates, suggested_price - price, 0))::DECIMAL(28, 2) AS shortfall,
       min(price_diff) FILTER (violates) AS worst_diff
FROM {{judged_sightings}}
WHERE seller IS NOT NULL
GROUP BY ALL
