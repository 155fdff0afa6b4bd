-- The rows that the exclusion list removes from each table.
WITH ids AS (
    SELECT 'listing_snapshots' AS table_name, listing_id FROM listing_snapshots
    UNION ALL SELECT 'restricted_snapshots', listing_id FROM restricted_snapshots
    UNION ALL SELECT 'violation_state', listing_id FROM violation_state
    UNION ALL SELECT 'restricted_state', listing_id FROM restricted_state
), flagged AS (
    SELECT *, (listing_id IN (SELECT listing_id FROM excluded_listings)) IS TRUE AS removed FROM ids
)
SELECT table_name,
       count(removed) AS rows_before,
       count(*) FILTER (removed) AS rows_removed,
       count(DISTINCT listing_id) FILTER (removed) AS listings_removed,
       count(*) FILTER (NOT removed) AS rows_after
FROM unnest(['listing_snapshots', 'restricted_snapshots', 'violation_state', 'restricted_state'])
    AS purged(table_name)
LEFT JOIN flagged USING (table_name)
GROUP BY ALL
