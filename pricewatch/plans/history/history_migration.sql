-- How each day's rows divide into stored, repeated and quarantined ones.
WITH source AS {{scan_snapshots}}, stored AS (
    SELECT snapshot_date, count(*) AS n, count(DISTINCT listing_id) AS listings,
           sum(price)::DECIMAL(28, 2) AS price_total
    FROM (SELECT DISTINCT * FROM source)
    GROUP BY ALL
)
SELECT snapshot_date, source_rows,
       coalesce(n, 0) AS stored_rows,
       coalesce(source_rows - n, 0) AS repeated_rows,
       if(snapshot_date IS NULL, source_rows, 0) AS quarantined_rows,
       coalesce(listings, 0) AS listing_count,
       price_total
FROM (SELECT snapshot_date, count(*) AS source_rows FROM source GROUP BY ALL)
LEFT JOIN stored USING (snapshot_date)
