-- Each sighting of the run date with its fate in the daily reports.
WITH sightings AS (
    SELECT 'summary' AS report, *,
           (SELECT count(*) FROM violation_state WHERE listing_id = s.listing_id) AS stored_rows
    FROM {{scan_snapshots}} s
    UNION ALL
    SELECT 'restricted', *, (SELECT count(*) FROM restricted_state WHERE listing_id = s.listing_id)
    FROM {{scan_restricted_snapshots}} s
)
SELECT report, listing_id, seller,
       CASE WHEN contains(seller_group, '-') THEN split_part(seller_group, '-', 1) END AS client,
       substr(seller_group, length(client) + 2) AS representative,
       ((price < suggested_price) IS TRUE)::INT AS is_violation,
       stored_rows,
       CASE WHEN report = 'summary' AND regexp_matches(product, '^\((RESTRITOS|NÃO MONITORADO)\)')
            THEN 'other_product'
            WHEN stored_rows = 0 THEN 'not_in_state'
            WHEN client IS NULL THEN 'unassigned'
            ELSE 'reported' END AS outcome
FROM sightings
WHERE snapshot_date = DATE '2025-03-14'
