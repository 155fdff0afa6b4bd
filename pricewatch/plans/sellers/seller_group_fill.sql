-- Each sighting with the last group stated for its seller.
WITH stated AS (
    SELECT seller, snapshot_date AS group_date, max(seller_group) AS filled_group
    FROM {{judged_sightings}}
    WHERE seller IS NOT NULL AND seller_group IS NOT NULL
    GROUP BY ALL
)
SELECT listing_id, snapshot_date, h.seller, seller_group, group_date, filled_group,
       regexp_extract(filled_group, '^[^-]*') AS client,
       CASE WHEN contains(filled_group, '-')
            THEN substr(filled_group, instr(filled_group, '-') + 1) END AS representative
FROM {{scan_snapshots}} h
ASOF LEFT JOIN stated s ON h.seller = s.seller AND snapshot_date >= group_date
