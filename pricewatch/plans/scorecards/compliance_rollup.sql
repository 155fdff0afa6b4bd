-- Monthly figures by the owner at the time, at each grain.
WITH owners AS (
    SELECT DISTINCT seller, snapshot_date, client, representative FROM {{seller_group_fill}}
)
SELECT CASE WHEN grouping(o.representative) = 1 THEN 'month'
            WHEN grouping(o.client) = 1 THEN 'representative' ELSE 'client' END AS grain,
       month_start, o.representative, o.client,
       count(*) AS row_count,
       count(*) FILTER (violates) AS violating_rows,
       count(DISTINCT listing_id) FILTER (violates) AS violating_listings,
       sum(if(violates, suggested_price - price, 0))::DECIMAL(28, 2) AS shortfall,
       violating_rows / row_count AS violation_rate
FROM {{judged_sightings}} LEFT JOIN owners o USING (seller, snapshot_date)
GROUP BY month_start, ROLLUP (o.representative, o.client)
