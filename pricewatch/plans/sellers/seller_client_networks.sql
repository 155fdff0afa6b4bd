-- The sellers that each seller reaches through shared clients.
WITH RECURSIVE links AS (
    SELECT DISTINCT seller, nullif(regexp_replace(
        regexp_extract(seller_group, '^[^-]*'), '{{outer_space}}', '', 'g'), '') AS client
    FROM listing_snapshots
    WHERE seller IS NOT NULL
), reach AS (
    SELECT seller, seller AS reached FROM links
    UNION
    SELECT reach.seller, b.seller
    FROM reach JOIN links a ON a.seller = reached JOIN links b ON b.client = a.client
)
SELECT reach.seller, min(reached) AS network, count(DISTINCT reached) AS seller_count,
       count(DISTINCT client) AS client_count
FROM reach JOIN links ON links.seller = reached
GROUP BY ALL
