-- Each sighting with its streak, its owner and its fate in the streak report.
WITH owners AS (SELECT DISTINCT seller, snapshot_date, filled_group FROM {{seller_group_fill}})
SELECT listing_id, snapshot_date, seller, filled_group,
       ((price < suggested_price) IS TRUE)::INT AS is_violation,
       count(*) FILTER ((price < suggested_price) IS NOT TRUE) OVER (
           PARTITION BY listing_id ORDER BY snapshot_date NULLS FIRST) AS streak_id,
       CASE WHEN is_violation = 0 THEN 'compliant'
            WHEN (price_diff < 0) IS NOT TRUE THEN 'difference_disagrees'
            WHEN starts_with(product, '(NÃO MONITORADO)') THEN 'unmonitored'
            WHEN listing_id IN (SELECT listing_id FROM excluded_listings) THEN 'excluded'
            WHEN starts_with(product, '(RESTRITOS)') THEN 'restricted'
            ELSE 'monitored' END AS outcome
FROM {{scan_snapshots}} LEFT JOIN owners USING (seller, snapshot_date)
